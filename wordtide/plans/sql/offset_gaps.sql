SELECT topic, partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS n_missing,
    lag(arrival_ms) OVER in_order AS previous_arrival_ms, arrival_ms AS next_arrival_ms,
    topic IN (SELECT topic FROM topics WHERE cleanup_policy = 'compact') AS compacted
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
