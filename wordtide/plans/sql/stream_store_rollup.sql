SELECT minute_end_ms, word, sum(n)::BIGINT AS n, count(*) AS n_batches FROM counts GROUP BY ALL
