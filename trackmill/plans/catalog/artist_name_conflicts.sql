-- The pairs of artist and name in which either also occurs with another.
SELECT entry.uri AS artist_uri, entry.name AS artist_name, count(*) AS n_credits,
       count(*) OVER (PARTITION BY artist_uri) AS n_names,
       count(*) OVER (PARTITION BY artist_name) AS n_namesakes
FROM (SELECT unnest(artists) AS entry FROM track_catalog)
WHERE entry.uri IS NOT NULL AND entry.name != ''
GROUP BY artist_uri, artist_name
QUALIFY n_names > 1 OR n_namesakes > 1
