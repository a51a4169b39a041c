SELECT topic, word, batch_time_ms,
    lag(batch_time_ms) OVER (PARTITION BY topic, word ORDER BY batch_time_ms) AS previous_batch_ms, count(*) AS n
FROM nonempty_words
GROUP BY topic, word, batch_time_ms
QUALIFY previous_batch_ms IS NULL OR batch_time_ms - previous_batch_ms > 1800000
