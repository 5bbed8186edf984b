SELECT store_id, product_id, CAST(GROUPING(store_id, product_id) AS INTEGER) AS grouping_level,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide GROUP BY ROLLUP (store_id, product_id)
HAVING count(*) > 0
