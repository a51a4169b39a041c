WITH held AS (SELECT DISTINCT delivery, word FROM nonempty_words ANTI JOIN stop_words USING (word)),
threshold AS (SELECT greatest(10, count(DISTINCT delivery) / 1000) AS least_support FROM held),
ones AS (
    SELECT delivery, word AS word_set, word AS last_word, count(*) OVER (PARTITION BY word) AS support FROM held
    QUALIFY support >= (FROM threshold)
),
twos AS (
    SELECT delivery, a.word_set || ' ' || b.last_word AS word_set, b.last_word,
        count(*) OVER (PARTITION BY a.word_set, b.last_word) AS support
    FROM ones a JOIN ones b USING (delivery) WHERE a.last_word < b.last_word
    QUALIFY count(*) OVER (PARTITION BY a.word_set, b.last_word) >= (FROM threshold)
),
threes AS (
    SELECT delivery, a.word_set || ' ' || b.last_word AS word_set, b.last_word,
        count(*) OVER (PARTITION BY a.word_set, b.last_word) AS support
    FROM twos a JOIN ones b USING (delivery) WHERE a.last_word < b.last_word
    QUALIFY count(*) OVER (PARTITION BY a.word_set, b.last_word) >= (FROM threshold)
)
SELECT DISTINCT word_set, 2 AS set_size, support FROM twos
UNION ALL
SELECT DISTINCT word_set, 3, support FROM threes
UNION ALL
SELECT a.word_set || ' ' || b.last_word, 4, count(*)
FROM threes a JOIN ones b USING (delivery) WHERE a.last_word < b.last_word
GROUP BY 1 HAVING count(*) >= (FROM threshold)
