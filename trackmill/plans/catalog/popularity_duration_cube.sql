-- Tracks and mean markets by band of popularity and of length, with subtotals.
WITH banded AS (
    SELECT if(popularity BETWEEN 0 AND 100, CAST(popularity // 10 * 10 AS VARCHAR), 'unknown') AS by_popularity,
           CASE WHEN duration_ms IS NULL OR duration_ms < 1 THEN 'unknown'
                WHEN duration_ms // 60000 > 9 THEN '10+'
                ELSE CAST(duration_ms // 60000 AS VARCHAR) END AS by_minutes,
           coalesce(list_unique(available_markets), 0) AS n_markets
    FROM track_catalog
)
SELECT coalesce(by_popularity, '*') AS popularity_band, coalesce(by_minutes, '*') AS minutes_band,
       count(*) AS n_tracks, avg(n_markets) AS mean_markets
FROM banded
GROUP BY CUBE (by_popularity, by_minutes)
HAVING n_tracks > 0
