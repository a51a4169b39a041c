WITH
-- Messages with their text, batch and minute. DuckDB cannot replace ill-formed UTF-8 by U+FFFD, so
-- damaged bytes are cut, in hex, into characters and maximal ill-formed parts.
damaged AS (
    SELECT raw, array_to_string(list_transform(
        regexp_extract_all(hex(raw),
            '[0-7].|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
        lambda part: coalesce(try(decode(unhex(part))), chr(65533))), '') AS repaired
    FROM (SELECT msg_key AS raw FROM messages UNION SELECT msg_value FROM messages)
    WHERE try(decode(raw)) IS NULL AND raw IS NOT NULL
),
decoded AS (
    SELECT m.*,
        row_number() OVER (ORDER BY topic, partition_id, msg_offset) AS delivery,
        coalesce(k.repaired, try(decode(msg_key))) AS key_text,
        coalesce(v.repaired, try(decode(msg_value))) AS line,
        k.raw IS NOT NULL AS key_malformed,
        v.raw IS NOT NULL AS value_malformed,
        epoch_ms(arrival_time) AS arrival_ms,
        (epoch_ms(arrival_time) // 2000 + 1) * 2000 AS batch_time_ms,
        (epoch_ms(arrival_time) // 60000 + 1) * 60000 AS minute_end_ms
    FROM messages m LEFT JOIN damaged k ON k.raw = msg_key LEFT JOIN damaged v ON v.raw = msg_value
),
deliveries AS (
    SELECT *,
        CASE WHEN line = '' OR rtrim(line, ' ') <> '' THEN string_split(rtrim(line, ' '), ' ') ELSE [] END AS pieces,
        list_filter(string_split(line, ' '), lambda piece: piece <> '') AS nonempty_pieces
    FROM decoded
),
records AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset) = 1),
words AS (SELECT * EXCLUDE (pieces, nonempty_pieces, line, msg_value), unnest(pieces) AS word FROM deliveries),
nonempty_words AS (SELECT * FROM words WHERE word <> ''),
placed_words AS (
    SELECT delivery, topic, unnest(nonempty_pieces) AS word, generate_subscripts(nonempty_pieces, 1) AS pos
    FROM deliveries
),
batch_counts AS (SELECT batch_time_ms, word, count(*) AS n FROM words GROUP BY ALL),
batch_cells AS (
    SELECT batch_time_ms || ' ms' AS row_key, 'word_counts' AS column_family,
        hex(encode(word)) AS qualifier_hex, printf('%08X', n) AS value_hex
    FROM batch_counts
),
subscriptions AS (
    SELECT DISTINCT * FROM (SELECT group_name, unnest(string_split(topic_list, ',')) AS topic FROM consumer_groups)
    WHERE topic <> ''
),
-- Records with the batch that takes them when the job starts late and reads 100 a partition and batch. Each batch has
-- 100 places, and a record gets the one after its predecessor's or the first that it is due for, whichever is later.
caught_up AS (
    SELECT *, 1709258400000 + (rank + max(100 * due - rank) OVER in_order) // 100 * 2000 AS taken_ms
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS rank,
            greatest((arrival_ms - 1709258400000) // 2000 + 1, 1) AS due
        FROM records
    )
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
),
-- The store: its distinct writes, its current cells, and those among them that are counts.
writes AS (
    SELECT DISTINCT *, hex(qualifier) AS qualifier_hex, hex(cell_value) AS value_hex,
        epoch_ms(written_at) AS written_at_ms,
        try(decode(qualifier)) AS word,
        CASE WHEN regexp_full_match(row_key, '[0-9]{13} ms') THEN left(row_key, 13)::BIGINT END AS batch_time_ms,
        CASE WHEN octet_length(cell_value) = 4
            THEN (('0x' || hex(cell_value))::BIGINT + 2147483648) % 4294967296 - 2147483648 END AS n
    FROM cell_writes
),
cells AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY row_key, column_family, qualifier ORDER BY written_at DESC, write_id DESC) = 1
),
scanned_cells AS (
    SELECT row_key, (row_number() OVER (PARTITION BY row_key ORDER BY column_family, qualifier))::INT AS pos,
        column_family, qualifier_hex, value_hex, word, n::INT AS n, written_at_ms
    FROM cells
),
counts AS (
    SELECT row_key, batch_time_ms, word, n,
        (batch_time_ms + 59999) // 60000 * 60000 AS minute_end_ms,
        (batch_time_ms + 599999) // 600000 * 600000 AS period_end_ms
    FROM cells
    WHERE column_family = 'word_counts' AND batch_time_ms IS NOT NULL AND word IS NOT NULL AND n > 0
),
minute_counts AS (SELECT minute_end_ms, word, sum(n)::BIGINT AS n FROM counts GROUP BY ALL),
period_counts AS (SELECT period_end_ms, word, sum(n)::BIGINT AS n FROM counts GROUP BY ALL)
