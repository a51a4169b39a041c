WITH positions AS (
    SELECT topic, partition_id, next_offset FROM offset_commits
    WHERE group_name = 'counter-main' AND epoch_ms(committed_at) < 1709257800000
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT greatest(batch_time_ms, 1709258402000) || ' ms' AS row_key, word, count(*) AS n
FROM words LEFT JOIN positions USING (topic, partition_id)
WHERE topic IN (SELECT topic FROM subscriptions WHERE group_name = 'counter-main')
    AND CASE WHEN next_offset IS NULL THEN arrival_ms >= 1709258400000 ELSE msg_offset >= next_offset END
GROUP BY ALL
