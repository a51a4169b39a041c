"""Count words in a message log, store the counts as wide-column cells, and analyse the log and the store."""
