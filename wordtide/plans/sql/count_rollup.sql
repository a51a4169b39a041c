SELECT grain, (batch_time_ms + length_ms - 1) // length_ms * length_ms AS period_end_ms, word,
    sum(n)::BIGINT AS n, count(*) AS n_batches, max(n) AS peak
FROM counts, (VALUES ('minute', 60000), ('hour', 3600000), ('day', 86400000)) grains(grain, length_ms)
GROUP BY 1, 2, 3
