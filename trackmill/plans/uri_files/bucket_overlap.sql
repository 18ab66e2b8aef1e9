-- The valid URIs that every two buckets share.
WITH checked AS ({{uri_files/checked_lines}}),
members AS (
    SELECT DISTINCT bucket, uri FROM checked WHERE is_valid
),
sizes AS (
    SELECT bucket, count(*) AS n FROM members GROUP BY bucket
),
shared AS (
    SELECT a.bucket AS bucket_a, b.bucket AS bucket_b, count(*) AS n
    FROM members AS a JOIN members AS b USING (uri)
    GROUP BY ALL
)
SELECT a.bucket AS bucket_a, b.bucket AS bucket_b, coalesce(shared.n, 0) AS n_shared,
       a.n - n_shared AS n_only_a, b.n - n_shared AS n_only_b, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM sizes AS a
JOIN sizes AS b ON a.bucket < b.bucket
LEFT JOIN shared ON shared.bucket_a = a.bucket AND shared.bucket_b = b.bucket
