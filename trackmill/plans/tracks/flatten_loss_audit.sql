-- The tracks with an artist entry that is incomplete or holds the separator.
WITH joined AS (
    SELECT uri, artists, array_to_string(list_transform(artists, lambda artist: artist.name), ', ') AS names,
           array_to_string(list_transform(artists, lambda artist: artist.uri), ', ') AS uris
    FROM track_catalog
)
SELECT uri AS track_uri,
       len(list_filter(artists, lambda a: a.name IS NULL OR a.uri IS NULL)) > 0 AS has_gap,
       len(list_filter(artists, lambda a: contains(a.name, ', ') OR contains(a.uri, ', '))) > 0 AS has_separator,
       CAST(len(artists) AS INTEGER) AS n_entries,
       CAST(if(names != '', len(string_split(names, ', ')), 0) AS INTEGER) AS n_name_pieces,
       CAST(if(uris != '', len(string_split(uris, ', ')), 0) AS INTEGER) AS n_uri_pieces,
       n_name_pieces = n_uri_pieces AS in_step
FROM joined
WHERE has_gap OR has_separator
