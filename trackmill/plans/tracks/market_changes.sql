-- The markets that only one of two consecutive observations of a track has.
WITH observations AS ({{tracks/observations}}),
steps AS (
    SELECT uri, called_at, available_markets AS later, lag(available_markets) OVER in_time AS earlier,
           lag(called_at) OVER in_time AS previous_at
    FROM observations
    WHERE available_markets IS NOT NULL
    WINDOW in_time AS (PARTITION BY uri ORDER BY called_at)
)
SELECT uri, called_at AS changed_at, market, if(list_contains(later, market), 'added', 'removed') AS change_type,
       previous_at
FROM steps, unnest(list_distinct(list_concat(earlier, later))) AS entry(market)
WHERE list_contains(earlier, market) != list_contains(later, market)
