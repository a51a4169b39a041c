SELECT batch_time_ms, topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS n_records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM records
GROUP BY ALL
