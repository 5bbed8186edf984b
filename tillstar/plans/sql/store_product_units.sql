SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS store_total
FROM sales_wide GROUP BY store_id, product_id
