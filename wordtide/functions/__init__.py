"""Column expressions for text, time and cell encoding, using only built-in Spark functions."""
