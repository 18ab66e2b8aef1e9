-- The flat form of every record and malformed line, with empty text as null.
WITH records AS ({{tracks/track_records}})
SELECT nullif(name, '') AS track_name, nullif(uri, '') AS track_uri, popularity, duration_ms,
       nullif(album.uri, '') AS album_uri,
       nullif(array_to_string(list_transform(album.artists, lambda artist: artist.uri), ', '), '') AS album_artist_uris,
       nullif(array_to_string(list_transform(artists, lambda artist: artist.name), ', '), '') AS artist_names,
       nullif(array_to_string(list_transform(artists, lambda artist: artist.uri), ', '), '') AS artist_uris,
       nullif(array_to_string(available_markets, ', '), '') AS available_markets
FROM records
