-- Each track's distinct markets.
SELECT DISTINCT uri, name, album.uri AS album_uri, popularity, market
FROM track_catalog, unnest(available_markets) AS entry(market)
WHERE market IS NOT NULL
