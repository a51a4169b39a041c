WITH stepped AS (
    SELECT *, batch_time_ms - lag(batch_time_ms) OVER (PARTITION BY word ORDER BY batch_time_ms) AS step FROM counts
),
runs AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 2000) OVER (PARTITION BY word ORDER BY batch_time_ms) AS run
    FROM stepped
)
SELECT word, min(batch_time_ms) AS first_ms, max(batch_time_ms) AS last_ms, count(*) AS n_batches,
    sum(n)::BIGINT AS total, first(batch_time_ms ORDER BY n DESC, batch_time_ms) AS peak_ms,
    max(run_length) AS longest_run, max(step) AS longest_gap_ms
FROM (SELECT *, count(*) OVER (PARTITION BY word, run) AS run_length FROM runs)
GROUP BY word
