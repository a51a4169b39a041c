WITH earlier AS (
    SELECT row_key, column_family, qualifier_hex, last(value_hex ORDER BY written_at, write_id) AS old_value_hex
    FROM writes WHERE written_at_ms <= 1709247600000 GROUP BY ALL
)
SELECT row_key, column_family, qualifier_hex,
    CASE WHEN old_value_hex IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    old_value_hex, value_hex AS new_value_hex
FROM cells LEFT JOIN earlier USING (row_key, column_family, qualifier_hex)
WHERE old_value_hex IS DISTINCT FROM value_hex
