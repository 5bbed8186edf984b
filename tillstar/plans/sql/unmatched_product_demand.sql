SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units, min(order_ts) AS first_order_ts,
       max(order_ts) AS last_order_ts, max(received_at) AS last_received_at
FROM unmatched GROUP BY product_id
