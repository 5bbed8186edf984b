-- Shared steps, in DuckDB SQL, from delivered lines to the sales: split each
-- data line into RFC 4180 fields, type and validate them, reduce the master
-- to its first valid row per product, enrich and keep the first row per order.
-- Every report query continues this WITH clause.
feed_split AS (
  SELECT source_file, line_no, received_at, line,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM pos_feed
  WHERE line_no > 1 AND regexp_replace(line, '[ \t]', '', 'g') <> ''
),
feed_trimmed AS (
  SELECT source_file, line_no, received_at, line, len(fields) AS n_fields,
         trim(fields[1], ' ' || chr(9)) AS t0, trim(fields[2], ' ' || chr(9)) AS t1,
         trim(fields[3], ' ' || chr(9)) AS t2, trim(fields[4], ' ' || chr(9)) AS t3,
         trim(fields[5], ' ' || chr(9)) AS t4, trim(fields[6], ' ' || chr(9)) AS t5,
         trim(fields[7], ' ' || chr(9)) AS t6
  FROM feed_split
),
feed_typed AS (
  SELECT source_file, line_no, received_at, line, n_fields,
         CASE WHEN regexp_full_match(t0, '-?[0-9]+') THEN TRY_CAST(t0 AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(t1, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(t1, 1, 6) || '20' || substr(t1, 7), '%m/%d/%Y %H:%M') END
           AS order_ts,
         CASE WHEN regexp_full_match(t2, '-?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(t3, '-?[0-9]+') THEN TRY_CAST(t3 AS BIGINT) END AS customer_id,
         NULLIF(t4, '') AS customer_name,
         NULLIF(t5, '') AS gender,
         CASE WHEN regexp_full_match(t6, '-?[0-9]+') THEN TRY_CAST(t6 AS INTEGER) END AS quantity
  FROM feed_trimmed
),
feed_checked AS (
  SELECT *, CASE
      WHEN n_fields < 7 THEN 'too_few_fields'
      WHEN order_id IS NULL THEN 'bad_order_id'
      WHEN order_ts IS NULL THEN 'bad_order_ts'
      WHEN product_id IS NULL THEN 'bad_product_id'
      WHEN customer_id IS NULL THEN 'bad_customer_id'
      WHEN quantity IS NULL THEN 'bad_quantity'
      WHEN coalesce(length(customer_name), 0) > 255 THEN 'name_too_long'
      WHEN coalesce(length(gender), 0) > 10 THEN 'gender_too_long'
    END AS reject_reason
  FROM feed_typed
),
feed_records AS (
  SELECT * REPLACE (CASE WHEN length(customer_name) <= 255 THEN customer_name END AS customer_name,
                    CASE WHEN length(gender) <= 10 THEN gender END AS gender)
  FROM feed_checked
),
valid_transactions AS (
  SELECT source_file, line_no, received_at, order_id, order_ts, product_id, customer_id,
         customer_name, gender, quantity
  FROM feed_records WHERE reject_reason IS NULL
),
master_split AS (
  SELECT source_file, line_no, received_at, line,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM product_master
  WHERE line_no > 1 AND regexp_replace(line, '[ \t]', '', 'g') <> ''
),
master_trimmed AS (
  SELECT source_file, line_no, received_at, line, len(fields) AS n_fields,
         trim(fields[1], ' ' || chr(9)) AS t0, trim(fields[2], ' ' || chr(9)) AS t1,
         trim(replace(trim(fields[3], ' ' || chr(9)), '$', ''), ' ' || chr(9)) AS t2,
         trim(fields[4], ' ' || chr(9)) AS t3, trim(fields[5], ' ' || chr(9)) AS t4,
         trim(fields[6], ' ' || chr(9)) AS t5, trim(fields[7], ' ' || chr(9)) AS t6
  FROM master_split
),
master_typed AS (
  SELECT source_file, line_no, received_at, line, n_fields,
         CASE WHEN regexp_full_match(t0, '-?[0-9]+') THEN TRY_CAST(t0 AS BIGINT) END AS product_id,
         NULLIF(t1, '') AS product_name,
         CASE WHEN regexp_full_match(t2, '[+-]?[0-9]{1,8}(\.[0-9]{0,2})?')
              THEN TRY_CAST(t2 AS DECIMAL(10, 2)) END AS unit_price,
         CASE WHEN regexp_full_match(t3, '-?[0-9]+') THEN TRY_CAST(t3 AS BIGINT) END AS supplier_id,
         NULLIF(t4, '') AS supplier_name,
         CASE WHEN regexp_full_match(t5, '-?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS store_id,
         NULLIF(t6, '') AS store_name
  FROM master_trimmed
),
master_checked AS (
  SELECT *, CASE
      WHEN n_fields < 7 THEN 'too_few_fields'
      WHEN product_id IS NULL THEN 'bad_product_id'
      WHEN unit_price IS NULL THEN 'bad_price'
      WHEN supplier_id IS NULL THEN 'bad_supplier_id'
      WHEN store_id IS NULL THEN 'bad_store_id'
      WHEN coalesce(length(product_name), 0) > 255 OR coalesce(length(supplier_name), 0) > 255
           OR coalesce(length(store_name), 0) > 255 THEN 'name_too_long'
    END AS reject_reason
  FROM master_typed
),
master_records AS (
  SELECT * REPLACE (CASE WHEN length(product_name) <= 255 THEN product_name END AS product_name,
                    CASE WHEN length(supplier_name) <= 255 THEN supplier_name END AS supplier_name,
                    CASE WHEN length(store_name) <= 255 THEN store_name END AS store_name)
  FROM master_checked
),
current_master AS (
  SELECT product_id, product_name, unit_price, supplier_id, supplier_name, store_id, store_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM master_records WHERE reject_reason IS NULL
  ) WHERE rn = 1
),
enriched AS (
  SELECT t.*, m.product_name, m.unit_price, m.supplier_id, m.supplier_name, m.store_id,
         m.store_name
  FROM valid_transactions t JOIN current_master m USING (product_id)
),
unmatched AS (
  SELECT * FROM valid_transactions t
  WHERE NOT EXISTS (SELECT 1 FROM current_master m WHERE m.product_id = t.product_id)
),
sales AS (
  SELECT order_id, source_file, line_no, received_at, order_ts,
         CAST(order_ts AS DATE) AS order_date, day(order_ts) AS day, month(order_ts) AS month,
         quarter(order_ts) AS quarter, year(order_ts) AS year,
         dayofweek(order_ts) IN (0, 6) AS is_weekend,
         product_id, customer_id, customer_name, gender, quantity, product_name, unit_price,
         CAST(CAST(quantity AS DECIMAL(10, 0)) * unit_price AS DECIMAL(21, 2)) AS revenue,
         supplier_id, supplier_name, store_id, store_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY received_at, source_file, line_no) AS rn
    FROM enriched
  ) WHERE rn = 1
),
sales_wide AS (
  SELECT order_id, order_ts, order_date, month, quarter, year, is_weekend, customer_id,
         customer_name, gender, product_id, product_name, supplier_id, supplier_name,
         store_id, store_name, quantity, unit_price, revenue
  FROM sales
)
