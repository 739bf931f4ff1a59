WITH dd AS (SELECT DISTINCT * FROM device_days), s AS (
  SELECT device_id, measurement_day, status,
    lag(status) OVER w AS p, lead(status) OVER w AS n, row_number() OVER w AS i
  FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST)
), m AS (SELECT *, coalesce(p = n AND status <> p, false) AS marked FROM s),
a AS (SELECT *, max(CASE WHEN NOT marked THEN i END) OVER (PARTITION BY device_id ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor FROM m)
SELECT device_id, measurement_day, status,
  CASE WHEN marked AND (i - anchor) % 2 = 1 THEN p ELSE status END AS smoothed_status FROM a
