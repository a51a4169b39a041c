SELECT row_key, column_family, qualifier_hex, count(*) AS n_writes, count(DISTINCT cell_value) AS n_values,
    first(n ORDER BY written_at, write_id) AS first_n, last(n ORDER BY written_at, write_id) AS current_n,
    current_n - first_n AS net_change, max(written_at_ms) - min(written_at_ms) AS span_ms
FROM writes
GROUP BY row_key, column_family, qualifier_hex
HAVING count(*) > 1
