SELECT year, customer_id, count(*) AS n_orders, count(DISTINCT product_id) AS unique_products,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY year, customer_id
