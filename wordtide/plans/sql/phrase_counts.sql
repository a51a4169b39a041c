WITH phrases AS (
    SELECT topic, unnest([
        {n_words: 2, phrase: word || ' ' || lead(word) OVER in_row},
        {n_words: 3, phrase: word || ' ' || lead(word) OVER in_row || ' ' || lead(word, 2) OVER in_row}
    ], recursive := true)
    FROM placed_words WINDOW in_row AS (PARTITION BY delivery ORDER BY pos)
)
SELECT phrase, n_words, count(*) AS n, count(DISTINCT topic) AS n_topics
FROM phrases WHERE phrase IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
