SELECT row_key, column_family, qualifier_hex, value_hex, ('0x' || left(md5(qualifier), 1))::INT AS bucket,
    printf('%02d-', bucket) || row_key AS salted_key
FROM cells
