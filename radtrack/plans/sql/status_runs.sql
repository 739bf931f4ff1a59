WITH dd AS (SELECT DISTINCT * FROM device_days), s AS (
  SELECT *, CASE WHEN lag(status) OVER w IS DISTINCT FROM status OR lag(status) OVER w IS NULL THEN 1 ELSE 0 END AS nw,
    row_number() OVER w AS i
  FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST)
), r AS (SELECT *, sum(nw) OVER (PARTITION BY device_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT device_id, any_value(status) AS status, min(measurement_day) AS run_start, max(measurement_day) AS run_end,
  count(*) AS rows
FROM r GROUP BY device_id, run
