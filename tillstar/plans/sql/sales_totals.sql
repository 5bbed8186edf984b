SELECT count(*) AS n_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products
FROM sales
