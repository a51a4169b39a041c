WITH RECURSIVE links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT unnest([a.word, b.word]) AS source, unnest([b.word, a.word]) AS target
        FROM placed_words a JOIN placed_words b ON b.delivery = a.delivery AND b.pos = a.pos + 1 WHERE a.word <> b.word)
    GROUP BY source, target
),
degrees AS MATERIALIZED (SELECT source AS word, count(*) AS degree, count(*) OVER () AS n_words FROM links GROUP BY source),
scores(step, word, score, n_words) AS (
    SELECT 0, word, 1 / n_words, n_words FROM degrees
    UNION ALL
    SELECT step + 1, target, 0.15::DOUBLE / n_words + 0.85::DOUBLE * sum(score * share), n_words
    FROM scores JOIN links ON source = word WHERE step < 20 GROUP BY step, target, n_words
)
SELECT word, score, degree FROM scores JOIN degrees USING (word) WHERE step = 20
