-- The JSON objects as typed tracks.
SELECT * EXCLUDE (item), item ->> 'uri' AS uri, item ->> 'name' AS name,
       if(json_type(item, 'popularity') LIKE '%BIGINT', TRY_CAST(item ->> 'popularity' AS INT), NULL) AS popularity,
       if(json_type(item, 'duration_ms') LIKE '%BIGINT', TRY_CAST(item ->> 'duration_ms' AS INT), NULL) AS duration_ms,
       from_json(item -> 'album', '{"uri": "VARCHAR", "artists": [{"uri": "VARCHAR"}]}') AS album,
       from_json(item -> 'artists', '[{"name": "VARCHAR", "uri": "VARCHAR"}]') AS artists,
       from_json(item -> 'available_markets', '["VARCHAR"]') AS available_markets
FROM ({{tracks/json_objects}})
