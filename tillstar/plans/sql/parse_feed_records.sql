SELECT source_file, line_no, received_at, order_id, order_ts, product_id, customer_id,
       customer_name, gender, quantity, reject_reason
FROM feed_records
