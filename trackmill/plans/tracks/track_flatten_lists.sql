-- The flat form of each track with its lists kept as lists.
SELECT uri AS track_uri, name AS track_name, popularity, duration_ms, album.uri AS album_uri,
       list_transform(album.artists, lambda artist: artist.uri) AS album_artist_uris,
       list_transform(artists, lambda artist: artist.name) AS artist_names,
       list_transform(artists, lambda artist: artist.uri) AS artist_uris, available_markets
FROM track_catalog
