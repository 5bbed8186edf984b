SELECT product_id, count(*) AS n_rows,
       count(DISTINCT (product_name, unit_price, supplier_id, supplier_name, store_id, store_name))
         AS n_versions,
       arg_min(unit_price, (received_at, source_file, line_no)) AS first_price,
       arg_max(unit_price, (received_at, source_file, line_no)) AS last_price,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM master_records WHERE reject_reason IS NULL
GROUP BY product_id
HAVING count(DISTINCT (product_name, unit_price, supplier_id, supplier_name, store_id, store_name)) >= 2
