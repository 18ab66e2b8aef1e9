-- The lines of the URI files, stripped and checked.
SELECT *, regexp_replace(line_text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS uri,
       regexp_full_match(uri, 'music:track:[^:]*') AS is_valid
FROM uri_lines
WHERE starts_with(file_name, 'track_uris/part') AND ends_with(file_name, '.txt')
