SELECT customer_id, count(DISTINCT (customer_name, gender)) AS n_versions,
       count(*) AS n_sales,
       arg_min(customer_name, (order_ts, order_id)) AS first_name,
       arg_min(gender, (order_ts, order_id)) AS first_gender,
       arg_max(customer_name, (order_ts, order_id)) AS last_name,
       arg_max(gender, (order_ts, order_id)) AS last_gender
FROM sales GROUP BY customer_id
HAVING count(DISTINCT (customer_name, gender)) >= 2
