SELECT group_name, batch_time_ms || ' ms' AS row_key, word, count(*) AS n
FROM words JOIN subscriptions USING (topic)
GROUP BY ALL
