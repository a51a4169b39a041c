SELECT topic, partition_id, msg_offset, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS word
FROM deliveries
