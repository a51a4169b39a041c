SELECT row_key, column_family, qualifier_hex, value_hex, write_id, written_at_ms FROM cells
