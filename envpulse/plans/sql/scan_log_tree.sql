-- Every physical line of files named imports.jsonl two folders below the root.
SELECT '/logs/' || path AS source_file, line_no AS source_line,
       split_part(path, '/', 1) AS env_name, split_part(path, '/', 2) AS path_user, text AS value
FROM log_lines
WHERE regexp_matches(path, '^[^/]+/[^/]+/imports\.jsonl$')
