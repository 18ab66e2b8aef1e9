-- Each track's artists in credit order, under their most frequent names.
WITH credits AS ({{catalog/track_credits}}),
names AS (
    SELECT artist.uri AS artist_uri, artist.name AS artist_name
    FROM track_catalog, unnest(artists) AS entry(artist)
    WHERE artist.name != ''
    GROUP BY artist_uri, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_uri ORDER BY count(*) DESC, artist_name) = 1
)
SELECT uri AS track_uri, artist_uri,
       CAST(row_number() OVER (PARTITION BY uri ORDER BY first_place) AS INTEGER) AS credit_no, artist_name, album_uri
FROM credits LEFT JOIN names USING (artist_uri)
