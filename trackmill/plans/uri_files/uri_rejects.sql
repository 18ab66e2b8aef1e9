-- The lines of the URI files that are not track URIs, with the reason.
WITH checked AS ({{uri_files/checked_lines}})
SELECT bucket, file_name, line_no, uri AS stripped,
       CASE WHEN uri = '' THEN 'blank'
            WHEN NOT starts_with(uri, 'music:track:') THEN 'wrong_prefix'
            ELSE 'extra_parts' END AS reason
FROM checked
WHERE NOT is_valid
