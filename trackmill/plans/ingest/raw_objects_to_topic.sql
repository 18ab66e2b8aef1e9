-- One message per file that lies directly in the raw folder.
SELECT 'my_topic' AS topic, false AS has_key, octet_length(content) AS n_bytes, md5(content) AS value_md5
FROM raw_objects
WHERE regexp_full_match(file_name, 'raw/[^/]*')
