-- The catalog's tracks for each listed bucket's distinct valid URIs.
WITH checked AS ({{uri_files/checked_lines}}),
listed AS ({{lookup/listed_buckets}})
SELECT bucket, output_name, uri, name, popularity, duration_ms, album, artists, available_markets
FROM (SELECT DISTINCT bucket, uri FROM checked WHERE is_valid)
JOIN listed USING (bucket)
JOIN track_catalog USING (uri)
