SELECT month, store_id, customer_id, customer_name, count(DISTINCT product_id) AS unique_products,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY month, store_id, customer_id, customer_name
