SELECT topic, partition_id, msg_offset, key_text, line, key_malformed, value_malformed FROM decoded
