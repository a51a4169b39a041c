SELECT * FROM batch_cells
UNION ALL
SELECT row_key, column_family, qualifier_hex, value_hex
FROM cells ANTI JOIN batch_cells USING (row_key, column_family, qualifier_hex)
