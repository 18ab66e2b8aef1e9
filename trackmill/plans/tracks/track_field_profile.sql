-- How often each field is null or empty, and the range of its sizes.
WITH records AS ({{tracks/track_records}}),
fields(field_name, is_number, place) AS (
    VALUES ('uri', false, 1), ('name', false, 2), ('popularity', true, 3), ('duration_ms', true, 4),
           ('album.uri', false, 5), ('album.artists', false, 6), ('artists', false, 7), ('available_markets', false, 8)
),
measured AS (
    SELECT [length(uri), length(name), popularity, duration_ms, length(album.uri), len(album.artists), len(artists),
            len(available_markets)] AS sizes
    FROM records
    WHERE NOT malformed
)
SELECT field_name, count(sizes) AS n_records, count(sizes) - count(sizes[place]) AS n_null,
       count(*) FILTER (sizes[place] = 0 AND NOT is_number) AS n_empty,
       min(sizes[place]) AS min_size, max(sizes[place]) AS max_size
FROM fields LEFT JOIN measured ON true
GROUP BY field_name
