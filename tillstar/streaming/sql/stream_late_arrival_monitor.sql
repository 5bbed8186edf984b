, file_batches AS (
  SELECT source_file,
         CAST((row_number() OVER (ORDER BY received_at, source_file) - 1) // 100 AS BIGINT)
           AS batch_id
  FROM (SELECT DISTINCT source_file, received_at FROM pos_feed)
), lagged AS (
  SELECT b.batch_id, t.order_ts,
         CAST(floor((epoch(t.received_at) - epoch(t.order_ts)) / 60) AS BIGINT) AS lag
  FROM file_batches b LEFT JOIN valid_transactions t USING (source_file)
)
SELECT batch_id, count(order_ts) AS n_valid, count(*) FILTER (WHERE lag > 1440) AS n_late_day,
       max(lag) AS max_lag_minutes, min(order_ts) AS min_order_ts
FROM lagged GROUP BY batch_id
