SELECT topic, arrival_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS n_records,
    count(*) - count(msg_value) AS n_null_values,
    coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM records
GROUP BY ALL
