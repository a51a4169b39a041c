FROM scanned_cells
WHERE row_key IN (SELECT DISTINCT row_key FROM cells WHERE row_key >= '1709246' ORDER BY row_key LIMIT 1000)
