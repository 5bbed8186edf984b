SELECT source_file, line_no, received_at, order_id, order_ts, product_id, customer_id,
       customer_name, gender, quantity, product_name, unit_price, supplier_id, supplier_name,
       store_id, store_name
FROM enriched
