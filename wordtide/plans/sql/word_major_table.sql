SELECT word, (batch_time_ms + 3599999) // 3600000 * 3600000 AS hour_end_ms,
    list({batch_time_ms: batch_time_ms, n: n} ORDER BY batch_time_ms) AS series, sum(n)::BIGINT AS total
FROM counts
GROUP BY 1, 2
