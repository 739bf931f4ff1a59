WITH dd AS (SELECT DISTINCT * FROM device_days)
SELECT device_id, CAST(date_trunc('month', measurement_day) AS DATE) AS month, count(*) AS days,
  count(*) FILTER (WHERE status = 'Moving') AS moving,
  CAST(count(*) FILTER (WHERE status = 'Moving') AS DOUBLE) / count(*) AS share
FROM dd GROUP BY ALL
