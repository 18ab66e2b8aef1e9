-- Each album's tracks, artists, playing time, popularity and markets.
WITH credits AS ({{catalog/track_credits}}),
offers AS ({{catalog/market_offers}}),
albums AS (
    SELECT album.uri AS album_uri, count(*) AS n_tracks, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
           avg(popularity) AS mean_popularity
    FROM track_catalog
    WHERE album.uri IS NOT NULL
    GROUP BY album_uri
),
coverage AS (
    SELECT album_uri, market, count(*) AS n_offered FROM offers GROUP BY ALL
)
SELECT album_uri, n_tracks,
       (SELECT count(DISTINCT artist_uri) FROM credits WHERE album_uri = albums.album_uri) AS n_artists,
       total_duration_ms, mean_popularity,
       (SELECT count(*) FROM coverage WHERE album_uri = albums.album_uri AND n_offered = n_tracks) AS n_markets_whole,
       (SELECT count(*) FROM coverage WHERE album_uri = albums.album_uri AND n_offered < n_tracks) AS n_markets_partial
FROM albums
