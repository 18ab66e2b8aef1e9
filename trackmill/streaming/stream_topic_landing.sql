-- Each record once, with the UTC day of its time.
SELECT DISTINCT topic, partition_no, msg_offset, msg_time, time_type, msg_key, msg_value,
       CAST(make_timestamp(epoch_us(msg_time)) AS DATE) AS utc_day
FROM topic_records
