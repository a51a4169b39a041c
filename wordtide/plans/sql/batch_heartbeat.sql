WITH grid AS (
    SELECT unnest(range(min(batch_time_ms), max(batch_time_ms) + 1, 2000)) AS batch_time_ms FROM deliveries
),
arrived AS (SELECT batch_time_ms, count(*) AS n_rows FROM deliveries GROUP BY ALL),
counted AS (SELECT batch_time_ms, sum(n)::BIGINT AS n_words, count(*) AS n_cells FROM batch_counts GROUP BY ALL)
SELECT batch_time_ms, coalesce(n_rows, 0) AS n_rows, coalesce(n_words, 0) AS n_words, coalesce(n_cells, 0) AS n_cells,
    batch_time_ms - max(batch_time_ms) FILTER (counted.n_words > 0) OVER (ORDER BY batch_time_ms) AS idle_ms
FROM grid LEFT JOIN arrived USING (batch_time_ms) LEFT JOIN counted USING (batch_time_ms)
