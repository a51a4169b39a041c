WITH latencies AS (
    SELECT batch_time_ms, qualifier, min(written_at_ms) - batch_time_ms AS latency
    FROM writes WHERE column_family = 'word_counts' AND batch_time_ms IS NOT NULL GROUP BY batch_time_ms, qualifier
)
SELECT (batch_time_ms + 59999) // 60000 * 60000 AS minute_end_ms, count(DISTINCT batch_time_ms) AS n_batches,
    count(*) AS n_cells,
    list_sort(list(latency))[(count(*) * 50 + 99) // 100] AS p50_ms,
    list_sort(list(latency))[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(latency) AS max_ms, count(DISTINCT batch_time_ms) FILTER (latency > 2000) AS slow_batches
FROM latencies
GROUP BY 1
