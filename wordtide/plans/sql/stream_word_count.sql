SELECT batch_time_ms || ' ms' AS row_key, 'word_counts' AS column_family,
    hex(encode(word)) AS qualifier_hex, printf('%08X', count(*)) AS value_hex
FROM words
WHERE topic IN ('chat', 'alerts', 'search', 'support', 'reviews')
GROUP BY batch_time_ms, word
