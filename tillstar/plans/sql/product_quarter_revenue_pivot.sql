SELECT product_id, product_name,
       CAST(coalesce(sum(revenue) FILTER (WHERE quarter = 1), 0) AS DECIMAL(38, 2)) AS q1_sales,
       CAST(coalesce(sum(revenue) FILTER (WHERE quarter = 2), 0) AS DECIMAL(38, 2)) AS q2_sales,
       CAST(coalesce(sum(revenue) FILTER (WHERE quarter = 3), 0) AS DECIMAL(38, 2)) AS q3_sales,
       CAST(coalesce(sum(revenue) FILTER (WHERE quarter = 4), 0) AS DECIMAL(38, 2)) AS q4_sales,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS yearly_sales
FROM sales_wide WHERE year = 2019
GROUP BY product_id, product_name
ORDER BY product_id, product_name NULLS FIRST
