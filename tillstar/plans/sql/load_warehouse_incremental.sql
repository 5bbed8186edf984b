SELECT order_id, order_ts, product_id, customer_id, customer_name, gender, quantity,
       product_name, unit_price, revenue, supplier_id, supplier_name, store_id, store_name
FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM loaded_orders l WHERE l.order_id = s.order_id)
