SELECT topic,
    CASE WHEN topic NOT IN (SELECT topic FROM topics) THEN 'unknown_topic'
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN value_malformed THEN 'malformed_value'
        WHEN key_malformed THEN 'malformed_key'
        ELSE 'ok' END AS status,
    count(*) AS n_rows, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM decoded
GROUP BY 1, 2
