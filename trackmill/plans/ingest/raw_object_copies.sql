-- The non-empty files whose bytes equal those of an earlier file.
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY written_at, file_name) AS original_file_name,
       octet_length(content) AS n_bytes
FROM raw_objects
QUALIFY original_file_name != file_name AND n_bytes > 0
