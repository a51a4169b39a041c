WITH positions AS (
    SELECT group_name, topic, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT group_name, topic, partition_id, next_offset AS position, max(msg_offset) + 1 AS end_offset,
    CASE WHEN next_offset IS NOT NULL THEN greatest(max(msg_offset) + 1 - next_offset, 0) END AS offset_lag,
    CASE WHEN next_offset IS NOT NULL THEN count(*) FILTER (msg_offset >= next_offset) END AS unread_records,
    min(arrival_ms) FILTER (msg_offset >= next_offset) AS oldest_unread_ms
FROM records JOIN subscriptions USING (topic) LEFT JOIN positions USING (group_name, topic, partition_id)
GROUP BY group_name, topic, partition_id, next_offset
