FROM scanned_cells WHERE row_key = (SELECT min(row_key) FROM cells)
