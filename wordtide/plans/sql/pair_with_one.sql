SELECT word, 1 AS n FROM words
