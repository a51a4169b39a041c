SELECT * REPLACE ((row_number() OVER (PARTITION BY row_key ORDER BY column_family, qualifier_hex))::INT AS pos)
FROM scanned_cells WHERE word IN ('the', 'von')
QUALIFY dense_rank() OVER (ORDER BY row_key DESC) <= 100
