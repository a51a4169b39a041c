WITH sizes AS (
    SELECT topic, partition_id, count(*) AS n_records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM records GROUP BY ALL
),
peaks AS (
    SELECT topic, partition_id, max(n) AS peak_batch_records
    FROM (SELECT topic, partition_id, batch_time_ms, count(*) AS n FROM records GROUP BY ALL) GROUP BY ALL
),
top_keys AS (
    SELECT topic, partition_id, hex(msg_key) AS top_key_hex, count(*) AS n
    FROM records WHERE msg_key IS NOT NULL GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY count(*) DESC, msg_key) = 1
)
SELECT topic, partition_id, n_records, value_bytes, n_records / avg(n_records) OVER (PARTITION BY topic) AS load_ratio,
    peak_batch_records, top_key_hex, coalesce(n, 0) AS top_key_records
FROM sizes JOIN peaks USING (topic, partition_id) LEFT JOIN top_keys USING (topic, partition_id)
