SELECT year, month, gender, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY year, month, gender
