-- The tracks and albums on which an artist is a guest of an album's artist.
WITH credits AS ({{catalog/track_credits}}),
hosts AS (
    SELECT DISTINCT uri, artist.uri AS artist_uri
    FROM track_catalog, unnest(album.artists) AS entry(artist)
    WHERE artist.uri IS NOT NULL
),
guests AS (
    FROM credits ANTI JOIN hosts USING (uri, artist_uri)
)
SELECT guests.artist_uri AS guest_uri, hosts.artist_uri AS host_uri, count(*) AS n_tracks,
       count(DISTINCT album_uri) AS n_albums
FROM guests JOIN hosts USING (uri)
GROUP BY guest_uri, host_uri
