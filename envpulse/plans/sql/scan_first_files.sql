-- The first 40 scanned files in part-by-part path order, with their physical line counts.
WITH f AS (
  SELECT path FROM log_files
  WHERE kind = 'file' AND regexp_matches(path, '^[^/]+/[^/]+/imports\.jsonl$')
), ranked AS (
  SELECT path, row_number() OVER (ORDER BY string_split(path, '/')) AS file_rank FROM f
)
SELECT '/logs/' || r.path AS source_file, CAST(r.file_rank AS BIGINT) AS file_rank,
       CAST(count(l.line_no) AS BIGINT) AS n_lines
FROM ranked r LEFT JOIN log_lines l ON l.path = r.path
WHERE r.file_rank <= 40
GROUP BY 1, 2
