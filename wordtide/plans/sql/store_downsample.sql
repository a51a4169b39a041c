WITH aged AS (
    SELECT *, batch_time_ms <= (max(batch_time_ms) OVER () - 3600000) // 60000 * 60000 AS is_old FROM counts
)
SELECT (CASE WHEN is_old THEN 60000 ELSE 2000 END)::BIGINT AS resolution_ms,
    CASE WHEN is_old THEN minute_end_ms ELSE batch_time_ms END AS period_end_ms, word, sum(n)::BIGINT AS n
FROM aged
GROUP BY 1, 2, 3
