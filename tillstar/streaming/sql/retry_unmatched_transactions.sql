, first_master AS (
  SELECT product_id, product_name, unit_price, supplier_id, store_id,
         received_at AS master_received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM master_records WHERE reject_reason IS NULL
  ) WHERE rn = 1
), as_delivered AS (
  SELECT t.*, m.product_name, m.unit_price, m.supplier_id, m.store_id
  FROM valid_transactions t
  JOIN first_master m ON m.product_id = t.product_id AND m.master_received_at <= t.received_at
), refresh_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM as_delivered
  ) WHERE rn = 1
), left_unmatched AS (
  SELECT t.* FROM valid_transactions t
  WHERE NOT EXISTS (SELECT 1 FROM first_master m
                    WHERE m.product_id = t.product_id AND m.master_received_at <= t.received_at)
), retried AS (
  SELECT u.*, c.product_name, c.unit_price, c.supplier_id, c.store_id,
         row_number() OVER (PARTITION BY u.order_id
                            ORDER BY u.received_at, u.source_file, u.line_no) AS rn
  FROM left_unmatched u JOIN current_master c ON c.product_id = u.product_id
)
SELECT order_id, source_file, line_no, order_ts, product_id, customer_id, quantity,
       product_name, unit_price, supplier_id, store_id
FROM retried
WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM refresh_kept)
