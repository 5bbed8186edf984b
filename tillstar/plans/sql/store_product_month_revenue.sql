SELECT product_id, product_name, month, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales
FROM sales_wide
WHERE lower(strip_accents(trim(store_name, ' ' || chr(9)))) = 'riverside digital store'
GROUP BY product_id, product_name, month
ORDER BY product_id, month
