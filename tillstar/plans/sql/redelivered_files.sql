, files AS (
  SELECT source_file, min(received_at) AS received_at, count(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM pos_feed WHERE line_no > 1 GROUP BY source_file
), ranked AS (
  SELECT *, first_value(source_file) OVER w AS original_file,
         first_value(received_at) OVER w AS original_received_at, row_number() OVER w AS rn
  FROM files
  WINDOW w AS (PARTITION BY content ORDER BY received_at, source_file)
)
SELECT source_file, received_at, original_file, original_received_at, n_lines
FROM ranked WHERE rn > 1
