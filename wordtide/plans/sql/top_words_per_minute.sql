WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY minute_end_ms ORDER BY n DESC, word))::INT AS pos
    FROM minute_counts ANTI JOIN stop_words USING (word) WHERE word <> ''
    QUALIFY pos <= 10
)
SELECT a.minute_end_ms, a.pos, a.word, a.n, b.pos AS previous_pos
FROM ranked a LEFT JOIN ranked b ON b.word = a.word AND b.minute_end_ms = a.minute_end_ms - 60000
