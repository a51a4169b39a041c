WITH delays AS (
    SELECT s.group_name, r.topic, minute_end_ms, delivery, min(epoch_ms(committed_at) - arrival_ms) AS delay
    FROM records r JOIN subscriptions s USING (topic)
    LEFT JOIN offset_commits c
        ON c.group_name = s.group_name AND c.topic = r.topic AND c.partition_id = r.partition_id
        AND next_offset > msg_offset AND epoch_ms(committed_at) - arrival_ms BETWEEN 0 AND 300000
    GROUP BY ALL
)
SELECT group_name, topic, minute_end_ms, count(*) AS n_records, count(delay) AS n_acknowledged,
    avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM delays
GROUP BY ALL
