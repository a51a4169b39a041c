WITH per_sender AS (
    SELECT minute_end_ms, word, msg_key, count(*) AS sender_n,
        (sum(count(*)) OVER of_word)::BIGINT AS n, count(msg_key) OVER of_word AS n_senders
    FROM nonempty_words GROUP BY minute_end_ms, word, msg_key
    WINDOW of_word AS (PARTITION BY minute_end_ms, word)
)
SELECT minute_end_ms, word, n, hex(msg_key) AS key_hex, sender_n, n_senders
FROM per_sender
WHERE msg_key IS NOT NULL AND n >= 10 AND 2 * sender_n > n
