SELECT commit_id, group_name, max(msg_offset) + 1 AS end_offset,
    CASE WHEN count(msg_offset) > 0 THEN greatest(max(msg_offset) + 1 - next_offset, 0) END AS offset_lag,
    coalesce(epoch_ms(committed_at) - epoch_ms(min(arrival_time) FILTER (msg_offset >= next_offset)), 0) AS lag_ms
FROM offset_commits c
LEFT JOIN messages m ON m.topic = c.topic AND m.partition_id = c.partition_id AND arrival_time <= committed_at
WHERE next_offset IS NOT NULL
GROUP BY commit_id, group_name, next_offset, committed_at
