SELECT supplier_id, supplier_name, month, CAST(sum(quantity) AS BIGINT) AS monthly_sales
FROM sales_wide GROUP BY supplier_id, supplier_name, month
