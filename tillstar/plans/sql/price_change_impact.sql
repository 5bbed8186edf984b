, sale_prices AS (
  SELECT s.*, coalesce(
           (SELECT max_by(m.unit_price, (m.received_at, m.source_file, m.line_no)) FROM master_records m
            WHERE m.reject_reason IS NULL AND m.product_id = s.product_id AND m.received_at <= s.order_ts::TIMESTAMPTZ),
           (SELECT min_by(m.unit_price, (m.received_at, m.source_file, m.line_no)) FROM master_records m
            WHERE m.reject_reason IS NULL AND m.product_id = s.product_id)) AS price_in_force
  FROM sales s
)
SELECT product_id, count(*) AS n_sales, count(*) FILTER (price_in_force <> unit_price) AS n_repriced,
       sum(revenue) AS stored_revenue, sum(quantity * price_in_force) AS revenue_in_force,
       sum(quantity * price_in_force) - sum(revenue) AS difference
FROM sale_prices GROUP BY product_id
