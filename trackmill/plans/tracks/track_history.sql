-- Each track's versions with their periods of validity.
WITH observations AS ({{tracks/observations}}),
marked AS (
    SELECT *, (name, popularity, duration_ms)
              IS DISTINCT FROM lag((name, popularity, duration_ms)) OVER (PARTITION BY uri ORDER BY called_at) AS is_new
    FROM observations
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY uri ORDER BY called_at) AS version_no FROM marked
)
SELECT uri, version_no, name, popularity, duration_ms, min(called_at) AS valid_from,
       lead(min(called_at)) OVER (PARTITION BY uri ORDER BY version_no) AS valid_to, count(*) AS n_observations
FROM numbered
GROUP BY uri, version_no, name, popularity, duration_ms
