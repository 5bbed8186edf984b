, priced AS (
  SELECT product_id, unit_price, count(*) AS n_lines,
         arg_min(received_at, (received_at, source_file, line_no)) AS first_received_at,
         arg_min(source_file, (received_at, source_file, line_no)) AS first_source_file
  FROM master_records WHERE reject_reason IS NULL
  GROUP BY product_id, unit_price
)
SELECT p.product_id, p.unit_price, p.n_lines, p.first_received_at, p.first_source_file,
       p.unit_price = c.unit_price AS in_use
FROM priced p JOIN current_master c USING (product_id)
