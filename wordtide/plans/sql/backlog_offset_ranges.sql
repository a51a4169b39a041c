SELECT taken_ms AS batch_time_ms, topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) AS last_offset,
    count(*) AS n_records,
    (
        SELECT count(*) FROM caught_up r
        WHERE r.topic = t.topic AND r.partition_id = t.partition_id
            AND r.arrival_ms < t.taken_ms AND r.taken_ms > t.taken_ms
    ) AS backlog
FROM caught_up t
WHERE topic IN ('chat', 'alerts', 'search', 'support', 'reviews')
GROUP BY taken_ms, topic, partition_id
