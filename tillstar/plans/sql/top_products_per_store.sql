, per_product AS (
  SELECT store_id, product_id, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales FROM sales_wide GROUP BY store_id, product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY total_sales DESC, product_id)
                 AS INTEGER) AS rank
  FROM per_product
)
SELECT store_id, rank, product_id, total_sales FROM ranked WHERE rank <= 3
