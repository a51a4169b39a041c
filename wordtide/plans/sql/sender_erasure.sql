SELECT batch_time_ms || ' ms' AS row_key, word, count(*) AS old_n,
    nullif(count(*) FILTER (msg_key IS NULL OR msg_key NOT IN ('relay-main'::BLOB, 'user-5'::BLOB)), 0) AS new_n
FROM words GROUP BY batch_time_ms, word
