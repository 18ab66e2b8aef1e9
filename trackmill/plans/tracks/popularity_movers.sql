-- The 100 greatest rises and falls between first and last known popularity.
WITH observations AS ({{tracks/observations}}),
moves AS (
    SELECT uri, arg_min(popularity, called_at) AS first_popularity, arg_max(popularity, called_at) AS last_popularity,
           CAST(last_popularity AS BIGINT) - first_popularity AS delta,
           min(called_at) AS first_at, max(called_at) AS last_at
    FROM observations
    WHERE popularity IS NOT NULL
    GROUP BY uri
)
SELECT if(delta > 0, 'up', 'down') AS direction,
       CAST(row_number() OVER (PARTITION BY delta > 0 ORDER BY abs(delta) DESC, uri) AS INTEGER) AS rank_no, *
FROM moves
WHERE delta != 0
QUALIFY rank_no <= 100
