SELECT batch_time_ms || ' ms' AS row_key, word, n FROM batch_counts
