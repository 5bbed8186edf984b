SELECT source_file, line_no, received_at, product_id, product_name, unit_price, supplier_id,
       supplier_name, store_id, store_name, reject_reason
FROM master_records
