WITH pairs AS (
    SELECT word, other, count(*) AS n
    FROM (
        SELECT unnest([a.word, b.word]) AS word, unnest([b.word, a.word]) AS other
        FROM placed_words a CROSS JOIN range(1, 3) steps(step)
        JOIN placed_words b ON b.delivery = a.delivery AND b.pos = a.pos + step WHERE a.word <> b.word)
    GROUP BY ALL
),
scored AS (
    SELECT *, sum(n) OVER (PARTITION BY word) AS of_word, sum(n) OVER (PARTITION BY other) AS of_other,
        ln(n * sum(n) OVER () / (of_word * of_other)) * n / (n + 1) AS weight
    FROM pairs
),
contexts AS (
    SELECT word, other, weight / sqrt(sum(weight * weight) OVER (PARTITION BY word)) AS unit
    FROM scored WHERE weight > 0
),
similarities AS (
    SELECT a.word AS watched_word, b.word, sum(a.unit * b.unit) AS similarity, count(*) AS shared_contexts
    FROM contexts a JOIN contexts b USING (other)
    WHERE a.word IN (SELECT word FROM watch_rules) AND a.word <> b.word GROUP BY ALL
)
SELECT watched_word,
    (row_number() OVER (PARTITION BY watched_word ORDER BY round(similarity, 9) DESC, word))::INT AS pos,
    word, similarity, shared_contexts
FROM similarities
QUALIFY pos <= 10
