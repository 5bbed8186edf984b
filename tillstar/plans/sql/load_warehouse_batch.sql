SELECT order_id, order_ts, year, month, customer_id, customer_name, gender, product_id,
       product_name, supplier_id, supplier_name, store_id, store_name, quantity, unit_price,
       revenue
FROM sales_wide
