SELECT customer_id, customer_name, count(DISTINCT product_id) AS unique_products,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide WHERE year = 2019
GROUP BY customer_id, customer_name
ORDER BY total_sales DESC, customer_id, customer_name NULLS FIRST
LIMIT 5
