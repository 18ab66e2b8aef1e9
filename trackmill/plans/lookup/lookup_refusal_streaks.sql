-- The stretches of consecutive refused calls in each run.
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY called_at, call_id) AS place FROM lookup_responses
),
refusals AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS streak
    FROM calls
    WHERE http_status IN (429, 403)
)
SELECT run_id, arg_min(call_id, place) AS first_call_id, min(called_at) AS started_at, max(called_at) AS ended_at,
       count(*) AS n_calls, count(DISTINCT client_no) AS n_clients, CAST(sum(len(requested)) AS BIGINT) AS n_uris,
       CAST(sum(if(http_status = 403, 30, coalesce(retry_after, 1))) AS BIGINT) AS wait_seconds
FROM refusals
GROUP BY run_id, streak
