-- The damaged lines that still name a track of the catalog, and whether their bucket lacks that track.
WITH texts AS (
    SELECT bucket, regexp_replace(line_text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS stripped,
           count(*) AS n_lines
    FROM uri_lines
    WHERE starts_with(file_name, 'track_uris/part') AND ends_with(file_name, '.txt')
    GROUP BY ALL
),
shapes(place, flaw, shape) AS (
    VALUES (1, 'invisible_characters', '^music:track:([[:alnum:]]+)$'),
           (2, 'prefix_case', '^[Mm][Uu][Ss][Ii][Cc]:[Tt][Rr][Aa][Cc][Kk]:([[:alnum:]]+)$'),
           (3, 'missing_line_end', '(?s)^music:track:(.*music:track:)'),
           (4, 'extra_parts', '^music:track:([[:alnum:]]+):'),
           (5, 'link', '^https?://[^?#]*/track/([[:alnum:]]+)(?:[?#]|$)'),
           (6, 'bare_id', '^([[:alnum:]]+)$')
),
attempts AS (
    SELECT *, regexp_replace(stripped, '[\p{Z}\p{Cf}\t]', '', 'g') AS visible, regexp_extract(visible, shape, 1) AS id,
           regexp_extract_all(replace(visible, 'music:track:', ' '), ' ([[:alnum:]]+)', 1) AS all_ids
    FROM texts JOIN shapes ON NOT regexp_full_match(stripped, 'music:track:[[:alnum:]]+')
),
repairs AS (
    SELECT DISTINCT bucket, stripped, n_lines, min_by(flaw, place) AS flaw,
           'music:track:' || unnest(min_by(if(place IN (3, 4), all_ids, [id]), place)) AS uri
    FROM attempts
    WHERE id != ''
    GROUP BY bucket, stripped, n_lines
)
SELECT bucket, stripped, flaw, uri, n_lines,
       NOT EXISTS (SELECT 1 FROM texts WHERE texts.bucket = repairs.bucket AND texts.stripped = uri) AS is_new
FROM repairs
WHERE uri IN (SELECT uri FROM track_catalog)
