WITH numbered AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS place, count(*) OVER () AS n_cells FROM cells)
SELECT split_no::INT AS split_no, row_key AS split_row
FROM range(1, 16) splits(split_no) JOIN numbered ON place = (split_no * n_cells + 15) // 16
