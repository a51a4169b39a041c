WITH totals AS (
    SELECT topic, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY topic) AS in_topic,
        sum(count(*)) OVER (PARTITION BY word) AS of_word, sum(count(*)) OVER () AS in_all
    FROM nonempty_words GROUP BY topic, word
),
scored AS (
    SELECT *, n * ln((n / in_topic) / (of_word / in_all)) AS score FROM totals WHERE n * in_all > of_word * in_topic
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, word))::INT AS pos, word, n, score
FROM scored
QUALIFY pos <= 20
