-- The valid URIs that the catalog lacks, with the cause.
WITH checked AS ({{uri_files/checked_lines}}),
once_known AS (
    SELECT track.uri FROM lookup_responses, unnest(tracks) AS entry(track) WHERE http_status = 200
)
SELECT uri,
       CASE WHEN uri = 'music:track:' THEN 'empty_id'
            WHEN uri IN (FROM once_known) THEN 'withdrawn'
            ELSE 'unknown' END AS cause,
       count(*) AS n_lines, count(DISTINCT bucket) AS n_buckets, max(written_at) AS last_written_at
FROM checked ANTI JOIN track_catalog USING (uri)
WHERE is_valid
GROUP BY uri
