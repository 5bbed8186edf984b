, counted AS (
  SELECT source_file, store_id, terminal_no, max(sent_at) AS sent_at, max_by(n_lines, (sent_at, upload_id)) AS n_lines
  FROM store_uploads GROUP BY ALL
),
deliveries AS (
  SELECT source_file, store_id, min(sent_at) AS sent_at, sum(n_lines) AS declared FROM counted GROUP BY ALL
),
usable AS (
  SELECT source_file, store_id, count(*) AS n FROM enriched GROUP BY ALL
),
arrived AS (
  SELECT source_file, min(received_at) AS received_at FROM pos_feed GROUP BY ALL
)
SELECT d.store_id, year(d.sent_at) AS year, month(d.sent_at) AS month, count(*) AS n_deliveries,
       count(*) FILTER (a.source_file IS NULL) AS n_lost, sum(declared)::BIGINT AS declared_lines,
       sum(coalesce(u.n, 0))::BIGINT AS usable_lines, count(*) FILTER (coalesce(u.n, 0) < declared) AS n_short,
       max(floor((epoch_us(a.received_at) - epoch_us(d.sent_at)) / 60000000.0))::BIGINT AS max_delay_minutes
FROM deliveries d LEFT JOIN arrived a USING (source_file)
LEFT JOIN usable u ON u.source_file = d.source_file AND u.store_id = d.store_id
GROUP BY ALL
