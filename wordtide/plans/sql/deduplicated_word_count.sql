WITH first_tries AS (
    SELECT batch_time_ms, pieces FROM records
    QUALIFY record_time IS NULL
        OR row_number() OVER (PARTITION BY topic, partition_id, msg_key, msg_value, record_time ORDER BY msg_offset) = 1
),
kept AS (
    SELECT batch_time_ms, word, count(*) AS n
    FROM (SELECT batch_time_ms, unnest(pieces) AS word FROM first_tries) GROUP BY ALL
)
SELECT batch_time_ms, word, coalesce(kept.n, 0) AS n, batch_counts.n AS n_raw
FROM batch_counts LEFT JOIN kept USING (batch_time_ms, word)
