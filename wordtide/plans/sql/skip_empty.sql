SELECT DISTINCT row_key FROM batch_cells
