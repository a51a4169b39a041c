WITH pairs AS (
    SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS n
    FROM placed_words a CROSS JOIN range(1, 4) steps(step)
    JOIN placed_words b ON b.delivery = a.delivery AND b.pos = a.pos + step
    WHERE a.word <> b.word GROUP BY ALL
),
meetings AS (SELECT word, sum(n) AS m FROM (SELECT unnest([word_a, word_b]) AS word, n FROM pairs) GROUP BY word)
SELECT word_a, word_b, n, 2 * n * (SELECT sum(n) FROM pairs) / (a.m * b.m) AS lift
FROM pairs JOIN meetings a ON a.word = word_a JOIN meetings b ON b.word = word_b
WHERE n >= 5
