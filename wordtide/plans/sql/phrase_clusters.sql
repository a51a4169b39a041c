WITH RECURSIVE occurrences AS MATERIALIZED (SELECT word, count(*) AS n FROM placed_words GROUP BY word),
pairs AS (
    SELECT source, target, count(*) AS together
    FROM (
        SELECT unnest([a.word, b.word]) AS source, unnest([b.word, a.word]) AS target
        FROM placed_words a JOIN placed_words b ON b.delivery = a.delivery AND b.pos = a.pos + 1 WHERE a.word <> b.word)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT source, target FROM pairs JOIN occurrences a ON a.word = source JOIN occurrences b ON b.word = target
    WHERE together >= 3 AND 10 * together >= a.n AND 10 * together >= b.n
),
reachable(word, other) AS (
    SELECT source, source FROM links
    UNION
    SELECT word, target FROM reachable JOIN links ON source = other
)
SELECT word, min(other) AS cluster_word, count(*) AS cluster_size, n
FROM reachable JOIN occurrences USING (word)
GROUP BY word, n
