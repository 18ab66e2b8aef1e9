-- How each track's newest record differs from the catalog.
WITH records AS ({{tracks/track_records}}),
newest AS (
    FROM records
    WHERE uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY (written_at, file_name, line_no, item_no) DESC) = 1
),
compared AS (
    SELECT newest.uri AS stored_uri, track.uri AS catalog_uri, concat_ws(',',
        if(newest.name IS DISTINCT FROM track.name, 'name', NULL),
        if(newest.popularity IS DISTINCT FROM track.popularity, 'popularity', NULL),
        if(newest.duration_ms IS DISTINCT FROM track.duration_ms, 'duration_ms', NULL),
        if(newest.album IS DISTINCT FROM track.album, 'album', NULL),
        if(newest.artists IS DISTINCT FROM track.artists, 'artists', NULL),
        if(newest.available_markets IS DISTINCT FROM track.available_markets, 'available_markets', NULL)) AS differing
    FROM newest FULL JOIN track_catalog AS track ON track.uri = newest.uri
)
SELECT coalesce(stored_uri, catalog_uri) AS uri,
       CASE WHEN stored_uri IS NULL THEN 'inserted'
            WHEN catalog_uri IS NULL THEN 'deleted'
            WHEN differing = '' THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       if(change_type = 'updated', differing, NULL) AS changed_fields
FROM compared
