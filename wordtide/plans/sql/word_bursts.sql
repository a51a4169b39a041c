WITH hot AS (
    SELECT *, minute_end_ms - 60000 * row_number() OVER (PARTITION BY word ORDER BY minute_end_ms) AS burst
    FROM minute_counts a
    WHERE n >= 5 AND minute_end_ms >= (SELECT min(minute_end_ms) FROM minute_counts) + 900000
        AND 15 * n >= 4 * (
            SELECT coalesce(sum(n), 0) FROM minute_counts b
            WHERE b.word = a.word AND a.minute_end_ms - b.minute_end_ms BETWEEN 60000 AND 900000)
)
SELECT word, min(minute_end_ms) AS first_minute_ms, max(minute_end_ms) AS last_minute_ms,
    sum(n)::BIGINT AS total, max(n) AS peak
FROM hot
GROUP BY word, burst
