-- The tracks of each run, numbered in the order in which they were written.
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY called_at, call_id, place) AS record_no,
       call_id, called_at, track.uri AS track_uri, record_no % 10000 = 0 AS is_milestone,
       record_no = count(*) OVER (PARTITION BY run_id) AS is_last
FROM lookup_responses, unnest(tracks) WITH ORDINALITY AS entry(track, place)
WHERE http_status = 200 AND track IS NOT NULL
