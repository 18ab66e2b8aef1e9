-- Each pair of artists who share tracks, with the strength of the tie.
WITH credits AS ({{catalog/track_credits}}),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY artist_uri) AS n_credits FROM credits
)
SELECT a.artist_uri AS artist_a, b.artist_uri AS artist_b, count(*) AS n_tracks,
       count(DISTINCT a.album_uri) AS n_albums, avg(a.popularity) AS mean_popularity,
       count(*) / (max(a.n_credits) + max(b.n_credits) - count(*)) AS jaccard
FROM counted AS a JOIN counted AS b ON a.uri = b.uri AND a.artist_uri < b.artist_uri
GROUP BY artist_a, artist_b
