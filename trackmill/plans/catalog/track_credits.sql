-- Each track's distinct artists with their first place in its list.
SELECT uri, album.uri AS album_uri, popularity, duration_ms, artist.uri AS artist_uri, min(place) AS first_place
FROM track_catalog, unnest(artists) WITH ORDINALITY AS entry(artist, place)
WHERE artist.uri IS NOT NULL
GROUP BY ALL
