WITH per_record AS (
    SELECT *, count(*) AS n
    FROM (SELECT batch_time_ms, topic, partition_id, msg_offset, unnest(pieces) AS word FROM records) GROUP BY ALL
)
SELECT batch_time_ms, word,
    list_sort(list({topic: topic, partition_id: partition_id, msg_offset: msg_offset, n: n})) AS postings,
    sum(n)::BIGINT AS total
FROM per_record
GROUP BY ALL
