-- The load, sizes, redeliveries and lateness of each partition.
WITH records AS (
    SELECT topic, partition_no, msg_offset, epoch_us(msg_time) AS micros,
           coalesce(octet_length(msg_value), 0) AS n_bytes, count(*) AS n_deliveries
    FROM topic_records
    GROUP BY ALL
),
timed AS (
    SELECT *, max(micros) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - micros AS lateness FROM records
)
SELECT topic, partition_no, count(*) AS n_records, CAST(sum(n_deliveries - 1) AS BIGINT) AS n_redelivered,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share, CAST(sum(n_bytes) AS BIGINT) AS total_bytes,
       max(n_bytes) AS max_bytes, count(*) FILTER (lateness > 300000000) AS n_late,
       max(lateness) // 1000 AS max_lateness_ms
FROM timed
GROUP BY topic, partition_no
