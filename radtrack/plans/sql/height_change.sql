WITH dd AS (SELECT DISTINCT * FROM device_days), h AS (
  SELECT device_id, measurement_day, height,
    lag(CASE WHEN isnan(height) THEN NULL ELSE height END) OVER w AS prev_h,
    CASE WHEN isnan(height) THEN NULL ELSE height END AS h
  FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST))
SELECT device_id, measurement_day, height, abs(h - prev_h) AS height_difference FROM h
