WITH totals AS (SELECT period_end_ms, sum(n) AS total FROM period_counts GROUP BY ALL)
SELECT a.period_end_ms,
    (row_number() OVER (
        PARTITION BY a.period_end_ms
        ORDER BY a.n::HUGEINT * 1000000000000000000000000 // (coalesce(b.n, 0) + 1) DESC, a.word))::INT AS pos,
    a.word, a.n, coalesce(b.n, 0) AS previous_n, (a.n / t.total) / ((coalesce(b.n, 0) + 1) / p.total) AS lift
FROM period_counts a
JOIN totals t ON t.period_end_ms = a.period_end_ms
JOIN totals p ON p.period_end_ms = a.period_end_ms - 600000
LEFT JOIN period_counts b ON b.word = a.word AND b.period_end_ms = p.period_end_ms
WHERE a.word <> '' AND a.n >= 5
QUALIFY pos <= 20
