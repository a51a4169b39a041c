SELECT topic, partition_id, msg_offset, batch_time_ms FROM decoded
