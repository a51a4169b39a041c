WITH stepped AS (
    SELECT msg_key, arrival_ms, len(pieces) AS n_words,
        arrival_ms - lag(arrival_ms) OVER (PARTITION BY msg_key ORDER BY arrival_ms) AS step
    FROM deliveries WHERE msg_key IS NOT NULL
)
SELECT hex(msg_key) AS key_hex, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, count(*) AS n_messages,
    sum(n_words)::BIGINT AS n_words
FROM (SELECT *, count(*) FILTER (step > 30000) OVER (PARTITION BY msg_key ORDER BY arrival_ms) AS session FROM stepped)
GROUP BY msg_key, session
