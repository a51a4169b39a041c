SELECT minute_end_ms, term, count(*) AS n
FROM (SELECT minute_end_ms, unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+')) AS term FROM decoded)
ANTI JOIN stop_words ON term = lower(word)
GROUP BY ALL
