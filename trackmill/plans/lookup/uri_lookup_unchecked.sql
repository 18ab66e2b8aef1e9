-- Every line of the part files with the track that it names, if any.
WITH requests AS (
    SELECT bucket, file_name, line_no, regexp_replace(line_text, '[\t-\r\x85\p{Z}]+$', '') AS uri
    FROM uri_lines
    WHERE regexp_full_match(file_name, 'track_uris/part[^/]*')
)
SELECT requests.*, track.uri IS NOT NULL AS found, name, popularity, duration_ms, album.uri AS album_uri
FROM requests LEFT JOIN track_catalog AS track ON track.uri = requests.uri
