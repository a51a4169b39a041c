WITH taken AS (
    SELECT request_id, row_key, count(*) AS n_cells
    FROM scan_requests r JOIN cells c
        ON (r.word IS NULL OR encode(r.word) = qualifier)
        AND (start_row IS NULL OR row_key >= start_row) AND (stop_row IS NULL OR row_key < stop_row)
    WHERE column_family = 'word_counts'
    GROUP BY request_id, row_key, row_limit
    QUALIFY row_limit IS NULL OR row_number() OVER (PARTITION BY request_id ORDER BY row_key) <= row_limit
)
SELECT request_id, count(row_key) AS n_rows, coalesce(sum(n_cells), 0)::BIGINT AS n_cells,
    min(row_key) AS first_row, max(row_key) AS last_row
FROM scan_requests LEFT JOIN taken USING (request_id)
GROUP BY request_id
