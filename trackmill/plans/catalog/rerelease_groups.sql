-- The tracks that chains of close durations connect within one title and lead artist.
WITH recordings AS (
    SELECT uri, popularity, duration_ms,
           regexp_replace(lower(name), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS title,
           list_filter(artists, lambda artist: artist.uri IS NOT NULL)[1].uri AS lead_uri
    FROM track_catalog
    WHERE duration_ms >= 1 AND title != '' AND lead_uri IS NOT NULL
),
spaced AS (
    SELECT *, duration_ms - lag(duration_ms) OVER (PARTITION BY title, lead_uri ORDER BY duration_ms) AS gap
    FROM recordings
),
chained AS (
    SELECT *, count(*) FILTER (gap > 2000) OVER (PARTITION BY title, lead_uri ORDER BY duration_ms) AS chain_no
    FROM spaced
)
SELECT uri AS track_uri,
       first_value(uri) OVER (PARTITION BY title, lead_uri, chain_no
                              ORDER BY popularity DESC NULLS LAST, uri) AS main_uri,
       count(*) OVER (PARTITION BY title, lead_uri, chain_no) AS group_size
FROM chained
QUALIFY group_size >= 2
