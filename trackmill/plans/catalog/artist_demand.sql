-- Each bucket's 20 artists whose tracks are on the most valid lines.
WITH checked AS ({{uri_files/checked_lines}}),
credits AS ({{catalog/track_credits}})
SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, artist_uri) AS INTEGER) AS rank_no,
       artist_uri, count(*) AS n_lines, count(DISTINCT uri) AS n_tracks
FROM checked JOIN credits USING (uri)
WHERE is_valid
GROUP BY bucket, artist_uri
QUALIFY rank_no <= 20
