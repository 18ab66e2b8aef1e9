-- The 50 most popular tracks of each market.
WITH offers AS ({{catalog/market_offers}})
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY popularity DESC, uri) AS INTEGER) AS rank_no,
       uri AS track_uri, name AS track_name, popularity
FROM offers
WHERE popularity IS NOT NULL
QUALIFY rank_no <= 50
