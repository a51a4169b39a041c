SELECT topic, partition_id, msg_offset, octet_length(msg_value) AS value_bytes
FROM records LEFT JOIN topics USING (topic)
QUALIFY CASE
    WHEN cleanup_policy = 'compact' THEN msg_key IS NOT NULL AND msg_value IS NOT NULL
        AND msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key)
    WHEN cleanup_policy = 'delete' AND retention_ms >= 0 THEN max(arrival_ms) OVER () - arrival_ms <= retention_ms
    ELSE true END
