-- Each market's tracks, exclusive tracks, artists and median popularity.
WITH credits AS ({{catalog/track_credits}}),
offers AS ({{catalog/market_offers}}),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY uri) AS n_markets FROM offers
),
reach AS (
    SELECT market, count(DISTINCT artist_uri) AS n_artists FROM offers LEFT JOIN credits USING (uri) GROUP BY market
)
SELECT market, count(*) AS n_tracks, count(*) / (SELECT count(*) FROM track_catalog) AS catalog_share,
       count(*) FILTER (n_markets = 1) AS n_exclusive, n_artists, median(popularity) AS median_popularity
FROM counted JOIN reach USING (market)
GROUP BY market, n_artists
