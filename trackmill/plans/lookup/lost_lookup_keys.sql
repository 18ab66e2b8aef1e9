-- Each bucket's URIs whose last call failed.
WITH requests AS (
    SELECT DISTINCT bucket, uri, call_id, called_at, http_status
    FROM lookup_responses, unnest(requested) AS entry(uri)
    WHERE uri IS NOT NULL
),
ranked AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER newest_first AS n_answers_since
    FROM requests
    WINDOW newest_first AS (PARTITION BY bucket, uri ORDER BY called_at DESC, call_id DESC)
)
SELECT bucket, uri, count(*) FILTER (n_answers_since = 0) AS n_failures,
       last(call_id ORDER BY called_at, call_id) AS last_call_id, max(called_at) AS last_failed_at,
       last(http_status ORDER BY called_at, call_id) AS last_status,
       max(called_at) FILTER (http_status = 200) AS last_answered_at
FROM ranked
GROUP BY bucket, uri
HAVING n_failures > 0
