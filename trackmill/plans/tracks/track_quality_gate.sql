-- Each record with each rule that it breaks.
WITH records AS ({{tracks/track_records}})
SELECT file_name, line_no, item_no, rule_name, uri
FROM records, LATERAL (VALUES
    ('bad_uri', regexp_full_match(uri, 'music:track:[^:]*')),
    ('no_name', name != ''),
    ('bad_popularity', popularity BETWEEN 0 AND 100),
    ('bad_duration', duration_ms >= 1),
    ('no_album', album.uri IS NOT NULL),
    ('no_artist', len(list_filter(artists, lambda artist: artist.uri IS NOT NULL)) > 0)
) AS rules(rule_name, is_met)
WHERE NOT malformed AND is_met IS NOT TRUE
