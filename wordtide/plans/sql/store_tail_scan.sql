FROM scanned_cells WHERE row_key IN (SELECT DISTINCT row_key FROM cells ORDER BY row_key DESC LIMIT 30)
