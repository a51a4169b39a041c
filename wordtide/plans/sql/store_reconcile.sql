SELECT batch_time_ms, count(*) FILTER (r.n = s.n) AS n_equal, count(*) FILTER (r.n <> s.n) AS n_different,
    count(*) FILTER (s.n IS NULL) AS n_missing, count(*) FILTER (r.n IS NULL) AS n_extra,
    (coalesce(sum(r.n), 0) - coalesce(sum(s.n), 0))::BIGINT AS net_difference
FROM batch_counts r FULL JOIN counts s USING (batch_time_ms, word)
GROUP BY ALL
