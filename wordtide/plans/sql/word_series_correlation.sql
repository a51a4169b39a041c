WITH candidates AS (SELECT word FROM minute_counts WHERE word <> '' GROUP BY word HAVING count(*) >= 5),
dense AS (
    SELECT word, minute_end_ms, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT word FROM candidates UNION SELECT word FROM watch_rules)
    CROSS JOIN (SELECT DISTINCT minute_end_ms FROM minute_counts)
    LEFT JOIN minute_counts USING (word, minute_end_ms)
),
correlations AS (
    SELECT a.word AS watched_word, b.word, corr(a.n, b.n) AS r
    FROM dense a JOIN dense b USING (minute_end_ms)
    WHERE a.word IN (SELECT word FROM watch_rules) AND b.word IN (SELECT word FROM candidates) AND a.word <> b.word
    GROUP BY ALL HAVING count(*) * sum(a.n * b.n) > sum(a.n) * sum(b.n)
)
SELECT watched_word, (row_number() OVER (PARTITION BY watched_word ORDER BY round(r, 9) DESC, word))::INT AS pos, word, r
FROM correlations
QUALIFY pos <= 10
