-- Each artist's tracks, albums, markets, playing time and popularity.
WITH credits AS ({{catalog/track_credits}}),
offers AS ({{catalog/market_offers}}),
roles AS (
    SELECT *, first_place = min(first_place) OVER (PARTITION BY uri) AS is_lead FROM credits
),
reach AS (
    SELECT artist_uri, count(DISTINCT market) AS n_markets FROM credits LEFT JOIN offers USING (uri) GROUP BY artist_uri
)
SELECT artist_uri, count(*) AS n_tracks, count(*) FILTER (is_lead) AS n_lead, count(DISTINCT album_uri) AS n_albums,
       n_markets, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, avg(popularity) AS mean_popularity,
       first(uri ORDER BY popularity DESC NULLS LAST, uri) AS top_track_uri
FROM roles JOIN reach USING (artist_uri)
GROUP BY artist_uri, n_markets
