-- The tracks that every two markets share.
WITH members AS (
    SELECT uri, unnest(list_distinct(available_markets)) AS market FROM track_catalog
),
sizes AS (
    SELECT market, count(*) AS n FROM members GROUP BY market
),
shared AS (
    SELECT a.market AS market_a, b.market AS market_b, count(*) AS n
    FROM members AS a JOIN members AS b USING (uri)
    GROUP BY ALL
)
SELECT a.market AS market_a, b.market AS market_b, coalesce(shared.n, 0) AS n_shared,
       a.n - n_shared AS n_only_a, b.n - n_shared AS n_only_b, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM sizes AS a
JOIN sizes AS b ON a.market < b.market
LEFT JOIN shared ON shared.market_a = a.market AND shared.market_b = b.market
