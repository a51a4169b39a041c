SELECT lag(batch_time_ms) OVER (ORDER BY batch_time_ms) AS previous_ms, batch_time_ms AS next_ms,
    (batch_time_ms - 1) // 2000 - lag(batch_time_ms) OVER (ORDER BY batch_time_ms) // 2000 AS missing_batches,
    sum(n)::BIGINT AS next_total
FROM counts
GROUP BY batch_time_ms
QUALIFY missing_batches > 0
