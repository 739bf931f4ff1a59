SELECT latitude, longitude, count(*) AS rows FROM device_days d
WHERE (height IS NULL OR isnan(height)) AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM elevation_cache c WHERE c.elevation IS NOT NULL
                  AND c.latitude = d.latitude AND c.longitude = d.longitude)
GROUP BY latitude, longitude
