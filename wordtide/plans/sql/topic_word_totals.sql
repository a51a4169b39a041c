SELECT grouping(topic) = 1 AS all_topics, coalesce(topic, '*') AS topic, word, count(*) AS n,
    count(DISTINCT delivery) AS n_messages, count(DISTINCT msg_key) AS n_senders
FROM words
GROUP BY GROUPING SETS ((words.topic, word), (word))
