-- Each bucket's distinct valid URIs with the UTC day on which they first came.
WITH checked AS ({{uri_files/checked_lines}})
SELECT bucket, uri, CAST(make_timestamp(epoch_us(min(written_at))) AS DATE) AS utc_day
FROM checked
WHERE is_valid
GROUP BY bucket, uri
