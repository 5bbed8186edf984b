SELECT supplier_id, supplier_name, quarter, month, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY supplier_id, supplier_name, quarter, month
ORDER BY supplier_id, quarter, month
