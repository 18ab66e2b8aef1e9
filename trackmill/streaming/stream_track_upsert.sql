-- Each requested URI's newest answer, unless that answer is null.
WITH newest AS (
    SELECT uri, called_at, tracks[place] AS track
    FROM lookup_responses, unnest(requested) WITH ORDINALITY AS entry(uri, place)
    WHERE http_status = 200 AND uri IS NOT NULL AND place <= len(tracks)
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY called_at DESC, call_id DESC, place DESC) = 1
)
SELECT uri, track.name, track.popularity, track.duration_ms, track.album, track.artists, track.available_markets,
       called_at
FROM newest
WHERE track IS NOT NULL
