-- Each valid URI of the listed buckets with the first bucket that holds it.
WITH checked AS ({{uri_files/checked_lines}})
SELECT uri, first(bucket ORDER BY list_order, bucket) AS owner_bucket, count(DISTINCT bucket) AS n_buckets,
       count(*) AS n_lines, min(written_at) AS first_written_at
FROM checked JOIN source_buckets USING (bucket)
WHERE is_valid
GROUP BY uri
