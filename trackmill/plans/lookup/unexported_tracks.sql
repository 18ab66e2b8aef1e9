-- The answered tracks that no record of the JSON lines holds.
WITH exported AS (SELECT item ->> 'uri' AS uri FROM ({{tracks/json_objects}})),
answers AS (
    SELECT called_at, unnest(tracks).uri AS uri FROM lookup_responses WHERE http_status = 200
)
SELECT uri, count(*) AS n_answers, max(called_at) AS last_answered_at
FROM answers ANTI JOIN exported USING (uri)
WHERE uri IS NOT NULL
GROUP BY uri
