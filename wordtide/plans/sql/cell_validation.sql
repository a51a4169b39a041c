SELECT write_id, row_key, column_family, qualifier_hex, value_hex,
    CASE WHEN column_family <> 'word_counts' THEN 'family'
        WHEN batch_time_ms IS NULL THEN 'row_key'
        WHEN batch_time_ms % 2000 <> 0 THEN 'off_interval'
        WHEN word IS NULL THEN 'qualifier'
        WHEN n IS NULL THEN 'value_length'
        WHEN n <= 0 THEN 'not_positive' END AS reason
FROM cells
WHERE reason IS NOT NULL
