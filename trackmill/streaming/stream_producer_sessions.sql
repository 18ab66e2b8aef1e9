-- Each partition's bursts of records, which gaps of more than 300 seconds separate.
WITH spaced AS (
    SELECT *,
           epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY topic, partition_no ORDER BY msg_time) AS gap
    FROM (SELECT DISTINCT * FROM topic_records)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY topic, partition_no ORDER BY msg_time) AS session_no
    FROM spaced
)
SELECT topic, partition_no, min(msg_time) AS started_at, max(msg_time) AS ended_at, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes
FROM numbered
GROUP BY topic, partition_no, session_no
