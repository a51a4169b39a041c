WITH current_values AS (
    SELECT * FROM records
    WHERE msg_key IS NOT NULL AND topic IN (SELECT topic FROM topics WHERE cleanup_policy = 'compact')
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key)
)
SELECT topic, word, count(*) AS n, count(DISTINCT delivery) AS n_keys
FROM (SELECT topic, delivery, unnest(pieces) AS word FROM current_values)
GROUP BY ALL
