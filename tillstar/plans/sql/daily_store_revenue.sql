SELECT order_date, store_id, count(*) AS n_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY order_date, store_id
