WITH points AS (
    SELECT topic, batch_time_ms, ln(count(*)) AS x, ln(count(DISTINCT word)) AS y FROM words GROUP BY ALL
),
fits AS (
    SELECT topic, count(*) AS n_batches, min(x) < max(x) AS x_varies, min(y) < max(y) AS y_varies,
        regr_intercept(y, x) AS a, regr_slope(y, x) AS b, corr(y, x) AS r
    FROM points GROUP BY topic
)
SELECT topic, n_batches, CASE WHEN x_varies THEN exp(a) END AS factor,
    CASE WHEN x_varies AND y_varies THEN b WHEN x_varies THEN 0 END AS exponent,
    CASE WHEN x_varies AND y_varies THEN r * r END AS r2
FROM fits
