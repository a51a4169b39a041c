WITH lines AS (
    SELECT unnest(string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, -1) ELSE text END, chr(10))) AS line
    FROM documents WHERE text <> ''
)
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
GROUP BY word
