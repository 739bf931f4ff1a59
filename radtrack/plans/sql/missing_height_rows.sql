SELECT device_id, measurement_day, unit, latitude, longitude, CAST(NULL AS DOUBLE) AS height,
  average_value, status FROM device_days WHERE (height IS NULL OR isnan(height))
