-- Each URI of an answered call with the track at the same place of the answer.
SELECT call_id, CAST(place - 1 AS INTEGER) AS item_no, bucket, called_at, requested_uri,
       tracks[place] IS NOT NULL AS found, tracks[place].uri AS track_uri, tracks[place].name AS name,
       tracks[place].popularity AS popularity, tracks[place].duration_ms AS duration_ms,
       tracks[place].album.uri AS album_uri
FROM lookup_responses, unnest(requested) WITH ORDINALITY AS entry(requested_uri, place)
WHERE http_status = 200
