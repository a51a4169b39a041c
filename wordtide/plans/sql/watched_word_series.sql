WITH dense AS (
    SELECT word, minute_end_ms, coalesce(n, 0) AS n, total
    FROM (SELECT DISTINCT word FROM watch_rules WHERE word IS NOT NULL)
    CROSS JOIN (SELECT minute_end_ms, sum(n) AS total FROM minute_counts GROUP BY ALL)
    LEFT JOIN minute_counts USING (word, minute_end_ms)
)
SELECT word, minute_end_ms, n, n / total AS share,
    (sum(n) OVER (PARTITION BY word ORDER BY minute_end_ms))::BIGINT AS running_total,
    avg(n) OVER (PARTITION BY word ORDER BY minute_end_ms RANGE 240000 PRECEDING) AS moving_avg
FROM dense
