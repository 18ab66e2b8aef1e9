-- The last answer for each track and time.
SELECT called_at, track.*
FROM lookup_responses, unnest(tracks) WITH ORDINALITY AS entry(track, place)
WHERE http_status = 200 AND track.uri IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track.uri, called_at ORDER BY call_id DESC, place DESC) = 1
