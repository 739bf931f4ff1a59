WITH c AS (
  SELECT CAST(date_trunc('month', captured_at) AS DATE) AS month, device_id, count(*) AS readings
  FROM measurements WHERE device_id IS NOT NULL AND captured_at >= TIMESTAMP '2010-01-01 00:00:00' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY readings DESC, device_id) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, device_id, readings FROM r WHERE rank <= 10
