-- Each listed bucket's valid URIs that no call has answered for it.
WITH checked AS ({{uri_files/checked_lines}}),
requests AS (
    SELECT bucket, http_status, unnest(requested) AS uri FROM lookup_responses
),
pending AS (
    SELECT bucket, uri FROM checked JOIN source_buckets USING (bucket) WHERE is_valid
    EXCEPT
    SELECT bucket, uri FROM requests WHERE http_status = 200
)
SELECT pending.*, EXISTS (FROM requests WHERE bucket = pending.bucket AND uri = pending.uri) AS tried_before,
       track.uri IS NOT NULL AS found, name, popularity
FROM pending LEFT JOIN track_catalog AS track ON track.uri = pending.uri
