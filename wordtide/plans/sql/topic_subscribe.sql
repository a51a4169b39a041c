SELECT topic, partition_id, msg_offset FROM messages WHERE topic IN ('chat', 'alerts', 'search', 'support', 'reviews')
