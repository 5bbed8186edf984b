SELECT source_file, line_no, order_id, order_ts, product_id, customer_id, quantity
FROM unmatched
