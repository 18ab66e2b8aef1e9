-- The URI files whose sorted lines equal those of an earlier file in their bucket.
WITH files AS (
    SELECT bucket, file_name, list_sort(list(line_text)) AS lines, max(written_at) AS written_at
    FROM uri_lines
    WHERE starts_with(file_name, 'track_uris/part') AND ends_with(file_name, '.txt')
    GROUP BY bucket, file_name
)
SELECT bucket, file_name,
       first_value(file_name) OVER (PARTITION BY bucket, lines ORDER BY written_at, file_name) AS original_file_name,
       len(lines) AS n_lines
FROM files
QUALIFY file_name != original_file_name
