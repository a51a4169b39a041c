SELECT * FROM batch_cells
