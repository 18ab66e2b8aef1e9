-- The listed buckets with their number and the name of their output.
SELECT bucket, CAST(row_number() OVER (ORDER BY list_order, bucket) AS INTEGER) AS bucket_no,
       'tracks_bucket_' || bucket_no || '.json' AS output_name
FROM source_buckets
