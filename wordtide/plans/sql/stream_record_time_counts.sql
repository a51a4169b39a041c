SELECT (epoch_ms(record_time) // 2000 + 1) * 2000 AS batch_time_ms, word, count(*) AS n
FROM words
WHERE abs(epoch_ms(record_time) - arrival_ms) <= 60000
GROUP BY 1, 2
