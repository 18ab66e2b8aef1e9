-- Each file of each bucket, and whether the lookup reads it.
SELECT bucket, file_name, starts_with(file_name, 'track_uris/part') AND ends_with(file_name, '.txt') AS selected,
       count(*) AS n_lines, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS n_bytes, max(written_at) AS written_at,
       count(*) FILTER (selected) OVER (PARTITION BY bucket) AS n_selected_in_bucket
FROM uri_lines
GROUP BY bucket, file_name
