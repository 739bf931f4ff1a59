WITH cached AS (
  SELECT latitude, longitude, elevation, resolved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY resolved_at, elevation) AS rn
    FROM elevation_cache WHERE elevation IS NOT NULL) WHERE rn = 1
)
SELECT d.device_id, d.measurement_day, d.unit, d.latitude, d.longitude,
  CASE WHEN (d.height IS NULL OR isnan(d.height)) AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN r.elevation
       WHEN isnan(d.height) THEN NULL ELSE d.height END AS height,
  d.average_value, d.status
FROM device_days d LEFT JOIN cached r ON d.latitude = r.latitude AND d.longitude = r.longitude
