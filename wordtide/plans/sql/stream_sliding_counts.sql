SELECT (arrival_ms // 10000 + step) * 10000 AS window_end_ms, word, count(*) AS n
FROM words, range(1, 4) steps(step)
GROUP BY ALL
