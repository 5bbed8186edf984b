, csv_text AS (
  SELECT source_file, line_no,
         list_transform(
           [CAST(order_id AS VARCHAR), strftime(order_ts, '%m/%d/%y %H:%M'),
            CAST(product_id AS VARCHAR), CAST(customer_id AS VARCHAR), customer_name, gender,
            CAST(quantity AS VARCHAR), product_name, CAST(unit_price AS VARCHAR),
            CAST(supplier_id AS VARCHAR), supplier_name, CAST(store_id AS VARCHAR), store_name],
           lambda v: CASE WHEN v IS NULL THEN ''
                          WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                          ELSE v END) AS fields
  FROM enriched
)
SELECT source_file, line_no, array_to_string(fields, ',') AS line
FROM csv_text
