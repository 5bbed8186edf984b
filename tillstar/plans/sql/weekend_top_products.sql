SELECT product_id, product_name, count(*) AS sales_count
FROM sales_wide WHERE is_weekend
GROUP BY product_id, product_name
ORDER BY sales_count DESC, product_id, product_name NULLS FIRST
LIMIT 5
