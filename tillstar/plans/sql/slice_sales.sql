SELECT order_id, order_ts, year, is_weekend, customer_id, product_id, product_name,
       supplier_id, supplier_name, store_id, store_name, quantity, unit_price, revenue
FROM sales_wide
WHERE lower(strip_accents(trim(supplier_name, ' ' || chr(9)))) = 'wentur imports' AND year = 2019
