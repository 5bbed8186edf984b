SELECT 'store_product_units' AS view_name,
       (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM sales_wide)) AS n_rows
UNION ALL
SELECT 'supplier_month_units',
       (SELECT count(*) FROM (SELECT DISTINCT supplier_id, supplier_name, month FROM sales_wide))
UNION ALL
SELECT 'customer_store_month_sales',
       (SELECT count(*) FROM (SELECT DISTINCT month, store_id, customer_id, customer_name
                              FROM sales_wide))
