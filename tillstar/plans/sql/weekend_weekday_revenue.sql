SELECT product_id,
       count(*) FILTER (WHERE is_weekend) AS weekend_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE is_weekend), 0) AS DECIMAL(38, 2)) AS weekend_sales,
       count(*) FILTER (WHERE NOT is_weekend) AS weekday_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_weekend), 0) AS DECIMAL(38, 2))
         AS weekday_sales
FROM sales_wide GROUP BY product_id
