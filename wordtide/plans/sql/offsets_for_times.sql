WITH starts AS (
    SELECT mark_ms, topic, partition_id,
        coalesce(min(msg_offset) FILTER (arrival_ms >= mark_ms), max(msg_offset) + 1) AS start_offset
    FROM records, (SELECT DISTINCT minute_end_ms - 60000 AS mark_ms FROM records)
    GROUP BY ALL
)
SELECT mark_ms, topic, partition_id, start_offset, count(*) FILTER (msg_offset >= start_offset) AS records_to_read
FROM starts JOIN records USING (topic, partition_id)
GROUP BY ALL
