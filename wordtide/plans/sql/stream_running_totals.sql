SELECT word, count(*) AS total, min(batch_time_ms) AS first_batch_ms, max(batch_time_ms) AS last_batch_ms
FROM words
GROUP BY word
