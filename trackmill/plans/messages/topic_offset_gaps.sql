-- The ranges of offsets that are absent between the records of each partition.
SELECT topic, partition_no, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS n_missing,
       lag(msg_time) OVER by_offset AS time_before, msg_time AS time_after
FROM topic_records
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0
