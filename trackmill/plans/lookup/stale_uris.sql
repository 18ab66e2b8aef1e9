-- The URIs that files written after their last answer still name.
WITH checked AS ({{uri_files/checked_lines}}),
answers AS (
    SELECT uri, max(called_at) AS last_answered_at
    FROM (SELECT called_at, unnest(requested) AS uri FROM lookup_responses WHERE http_status = 200)
    GROUP BY uri
)
SELECT uri, last_answered_at, count(*) AS n_lines_since, max(written_at) AS last_written_at
FROM checked JOIN answers USING (uri)
WHERE is_valid AND written_at > last_answered_at
GROUP BY uri, last_answered_at
