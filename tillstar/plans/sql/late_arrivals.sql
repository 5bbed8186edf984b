, lagged AS (
  SELECT *, CAST(floor((epoch(received_at) - epoch(order_ts)) / 60) AS BIGINT) AS lag
  FROM valid_transactions
)
SELECT year(order_ts) AS year, month(order_ts) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE lag > 1440) AS n_late_day,
       count(*) FILTER (WHERE lag > 43200) AS n_late_month,
       max(lag) AS max_lag_minutes, count(*) FILTER (WHERE lag < 0) AS n_negative
FROM lagged GROUP BY 1, 2
