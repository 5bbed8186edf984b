, per_q AS (
  SELECT product_id, product_name, quantity, CAST(count(*) AS HUGEINT) AS c
  FROM sales_wide GROUP BY product_id, product_name, quantity
), stats AS (
  SELECT *, sum(c) OVER w AS n, sum(c * quantity) OVER w AS s1,
         sum(c * quantity * quantity) OVER w AS s2
  FROM per_q WINDOW w AS (PARTITION BY product_id, product_name)
)
SELECT product_id, product_name, quantity, CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS avg_quantity,
       abs(CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) - quantity) AS quantity_deviation
FROM stats
WHERE (n * quantity - s1) * (n * quantity - s1) > 4 * (n * s2 - s1 * s1)
ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST
LIMIT 1000
