SELECT batch_time_ms, word, n FROM batch_counts
