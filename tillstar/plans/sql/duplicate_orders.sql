SELECT order_id, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (order_ts, product_id, customer_id, customer_name, gender, quantity))
         AS n_versions,
       arg_min(source_file, (received_at, source_file, line_no)) AS first_source_file,
       arg_min(line_no, (received_at, source_file, line_no)) AS first_line_no
FROM valid_transactions
GROUP BY order_id HAVING count(*) >= 2
