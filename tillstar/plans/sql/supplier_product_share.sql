, per_product AS (
  SELECT supplier_id, product_id, CAST(sum(revenue) AS DECIMAL(38, 2)) AS product_sales
  FROM sales_wide GROUP BY supplier_id, product_id
), with_total AS (
  SELECT *, CAST(sum(product_sales) OVER (PARTITION BY supplier_id) AS DECIMAL(38, 2))
           AS supplier_sales
  FROM per_product
)
SELECT supplier_id, product_id, product_sales, supplier_sales,
       CASE WHEN supplier_sales <> 0 THEN CAST(product_sales AS DOUBLE) / CAST(supplier_sales AS DOUBLE)
       END AS share
FROM with_total
