WITH taken AS (
    SELECT taken_ms, count(*) AS n_records, taken_ms - min(arrival_ms) AS max_wait_ms, flatten(list(pieces)) AS pieces
    FROM caught_up GROUP BY taken_ms
)
SELECT taken_ms AS batch_time_ms, n_records, len(pieces) AS n_words, len(list_distinct(pieces)) AS n_cells, max_wait_ms,
    (SELECT count(*) FROM caught_up r WHERE r.arrival_ms < t.taken_ms AND r.taken_ms > t.taken_ms) AS backlog
FROM taken t
