, later_lines AS (
  SELECT t.*, s.order_ts AS stored_order_ts, s.product_id AS stored_product_id, s.customer_id AS stored_customer_id,
         s.customer_name AS stored_customer_name, s.gender AS stored_gender, s.quantity AS stored_quantity,
         list_filter([CASE WHEN t.order_ts IS DISTINCT FROM s.order_ts THEN 'order_ts' END,
                      CASE WHEN t.product_id IS DISTINCT FROM s.product_id THEN 'product_id' END,
                      CASE WHEN t.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
                      CASE WHEN t.customer_name IS DISTINCT FROM s.customer_name THEN 'customer_name' END,
                      CASE WHEN t.gender IS DISTINCT FROM s.gender THEN 'gender' END,
                      CASE WHEN t.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END],
                     lambda f: f IS NOT NULL) AS changed_fields
  FROM valid_transactions t JOIN sales s USING (order_id)
  WHERE (t.received_at, t.source_file, t.line_no) > (s.received_at, s.source_file, s.line_no)
)
SELECT order_id, max_by(source_file, (received_at, source_file, line_no)) AS source_file,
       max_by(line_no, (received_at, source_file, line_no)) AS line_no, max(received_at) AS received_at,
       count(*) AS n_lines, changed_fields, order_ts, product_id, customer_id, customer_name, gender, quantity,
       stored_order_ts, stored_product_id, stored_customer_id, stored_customer_name, stored_gender, stored_quantity
FROM later_lines WHERE len(changed_fields) > 0
GROUP BY ALL
