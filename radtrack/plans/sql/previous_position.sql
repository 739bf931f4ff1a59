WITH dd AS (SELECT DISTINCT * FROM device_days)
SELECT device_id, measurement_day, latitude, longitude, height,
  lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
  CASE WHEN isnan(lag(height) OVER w) THEN NULL ELSE lag(height) OVER w END AS prev_height
FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST)
