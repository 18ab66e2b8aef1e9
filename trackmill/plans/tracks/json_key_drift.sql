-- Each top-level key and JSON type with its records and first and last time.
WITH objects AS ({{tracks/json_objects}})
SELECT member.key AS key_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       member.key IN ('uri', 'name', 'popularity', 'duration_ms', 'album', 'artists', 'available_markets') AS in_schema,
       count(*) AS n_records, min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM objects, json_each(item) AS member
GROUP BY 1, 2, 3
