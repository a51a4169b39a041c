WITH firing AS (
    SELECT rule_id, minute_end_ms, count(*) AS n,
        minute_end_ms - 60000 * row_number() OVER (PARTITION BY rule_id ORDER BY minute_end_ms) AS run
    FROM words w JOIN watch_rules r ON r.word = w.word AND (r.topic IS NULL OR r.topic = w.topic)
    GROUP BY rule_id, minute_end_ms, min_count HAVING count(*) >= min_count
)
SELECT rule_id, min(minute_end_ms) AS first_minute_ms, max(minute_end_ms) AS last_minute_ms,
    sum(n)::BIGINT AS total, max(n) AS peak
FROM firing
GROUP BY rule_id, run
