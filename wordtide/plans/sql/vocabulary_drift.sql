WITH shares AS (
    SELECT period_end_ms, word, n / sum(n) OVER (PARTITION BY period_end_ms) AS p,
        period_end_ms = min(period_end_ms) OVER (PARTITION BY word) AS is_new
    FROM period_counts
),
divergences AS (
    SELECT period_end_ms, sum(
        coalesce(p * log2(2 * p / (p + coalesce(q, 0))), 0) + coalesce(q * log2(2 * q / (q + coalesce(p, 0))), 0)
    ) / 2 AS divergence
    FROM shares FULL JOIN (SELECT period_end_ms + 600000 AS period_end_ms, word, p AS q FROM shares) USING (period_end_ms, word)
    GROUP BY ALL HAVING count(q) > 0
),
sizes AS (SELECT period_end_ms, count(*) AS n_words, count(*) FILTER (is_new) AS n_new FROM shares GROUP BY ALL)
SELECT period_end_ms, n_words, n_new, (sum(n_new) OVER (ORDER BY period_end_ms))::BIGINT AS vocabulary_size, divergence
FROM sizes LEFT JOIN divergences USING (period_end_ms)
