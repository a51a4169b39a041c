WITH rewinds AS (
    SELECT *, next_offset AS from_offset,
        lag(next_offset) OVER (PARTITION BY group_name, topic, partition_id ORDER BY committed_at, commit_id) AS until_offset
    FROM offset_commits WHERE next_offset IS NOT NULL
    QUALIFY from_offset < until_offset
)
SELECT commit_id, group_name, from_offset, until_offset, count(msg_offset) AS n_records,
    coalesce(sum(len(pieces)), 0)::BIGINT AS n_words
FROM rewinds w
LEFT JOIN records r
    ON r.topic = w.topic AND r.partition_id = w.partition_id AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
