-- The files, lines, rejects, URIs, requests and tracks of each listed bucket.
WITH checked AS ({{uri_files/checked_lines}}),
listed AS ({{lookup/listed_buckets}})
SELECT bucket, bucket_no, output_name, if(bucket IN (SELECT bucket FROM uri_lines), 'read', 'missing') AS status,
       count(DISTINCT file_name) AS n_files, count(line_no) AS n_lines, count(*) FILTER (NOT is_valid) AS n_rejected,
       count(DISTINCT checked.uri) FILTER (is_valid) AS n_uris, (n_uris + 49) // 50 AS n_chunks,
       count(DISTINCT track.uri) FILTER (is_valid) AS n_found
FROM listed
LEFT JOIN checked USING (bucket)
LEFT JOIN track_catalog AS track ON track.uri = checked.uri
GROUP BY bucket, bucket_no, output_name
