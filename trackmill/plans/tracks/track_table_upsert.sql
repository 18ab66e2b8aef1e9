-- The newest record of each track with the times of its first and last record.
WITH records AS ({{tracks/track_records}})
SELECT uri, name, popularity, duration_ms, album, artists, available_markets,
       min(written_at) OVER (PARTITION BY uri) AS first_written_at, written_at AS last_written_at
FROM records
WHERE uri IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY (written_at, file_name, line_no, item_no) DESC) = 1
