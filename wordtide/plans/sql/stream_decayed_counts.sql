SELECT word, max(batch_time_ms) AS last_batch_ms,
    sum(pow(0.5, ((SELECT max(batch_time_ms) FROM nonempty_words) - batch_time_ms) / 300000)) AS score
FROM nonempty_words
GROUP BY word
