SELECT batch_time_ms, (row_number() OVER (PARTITION BY batch_time_ms ORDER BY word))::INT AS pos, word, n,
    count(*) OVER (PARTITION BY batch_time_ms) > 10 AS has_more
FROM batch_counts
QUALIFY pos <= 10
