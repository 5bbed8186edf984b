SELECT product_id, product_name, month, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales,
       CAST(GROUPING(product_id, product_name, month) AS INTEGER) AS grouping_level
FROM sales_wide
WHERE lower(strip_accents(trim(supplier_name, ' ' || chr(9)))) = 'wentur imports' AND year = 2019
GROUP BY ROLLUP (product_id, product_name, month)
HAVING count(*) > 0
ORDER BY product_id NULLS FIRST, month NULLS FIRST
