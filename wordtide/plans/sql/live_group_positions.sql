WITH ends AS (
    SELECT topic, partition_id,
        coalesce(max(msg_offset + 1) FILTER (arrival_ms < 1709257800000), 0) AS at_start,
        coalesce(max(msg_offset + 1) FILTER (arrival_ms < 1709259600000), 0) AS at_stop,
        max(msg_offset + 1) AS at_last
    FROM deliveries WHERE topic IN (SELECT topic FROM subscriptions WHERE group_name = 'counter-main') GROUP BY ALL
),
committed AS (
    SELECT * FROM offset_commits WHERE group_name = 'counter-main' AND epoch_ms(committed_at) < 1709257800000
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
),
bounds AS (
    SELECT topic, partition_id, coalesce(next_offset, at_start) AS opened, greatest(opened, at_stop) AS paused,
        greatest(paused, at_last) AS closed
    FROM ends LEFT JOIN committed USING (topic, partition_id)
),
runs AS (
    SELECT 1 AS run_no, topic, partition_id, opened AS from_offset, paused AS until_offset FROM bounds
    UNION ALL SELECT 2, topic, partition_id, paused, closed FROM bounds
)
SELECT r.*, count(d.msg_offset) AS n_rows, coalesce(sum(len(pieces)), 0)::BIGINT AS n_words
FROM runs r LEFT JOIN deliveries d ON d.topic = r.topic AND d.partition_id = r.partition_id
    AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
