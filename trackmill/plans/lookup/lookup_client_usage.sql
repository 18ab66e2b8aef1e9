-- Each client's daily calls by outcome, and its most calls within 30 seconds.
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY client_no ORDER BY epoch_us(called_at) RANGE 29999999 PRECEDING) AS recent
    FROM lookup_responses
)
SELECT client_no, CAST(make_timestamp(epoch_us(called_at)) AS DATE) AS utc_day, count(*) AS n_calls,
       count(*) FILTER (http_status = 200) AS n_answered, count(*) FILTER (http_status IN (429, 403)) AS n_refused,
       n_calls - n_answered - n_refused AS n_failed,
       CAST(coalesce(sum(list_count(tracks)) FILTER (http_status = 200), 0) AS BIGINT) AS n_tracks,
       max(recent) AS peak_load
FROM calls
GROUP BY client_no, utc_day
