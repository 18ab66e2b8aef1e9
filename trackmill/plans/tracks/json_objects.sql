-- One row per JSON object or malformed line of the lookup's output.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN
                  CASE json_type(line_text) WHEN 'OBJECT' THEN [CAST(line_text AS JSON)]
                                            WHEN 'ARRAY' THEN json_extract(line_text, '$[*]') END
              END AS items,
           coalesce(len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) < len(items), true) AS malformed
    FROM track_lines
    WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
      AND regexp_matches(line_text, '[^\t-\r\x85\p{Z}]')
)
SELECT file_name, line_no, written_at, malformed, CAST(place - 1 AS INTEGER) AS item_no, item
FROM lines, unnest(if(malformed, [NULL], items)) WITH ORDINALITY AS entry(item, place)
