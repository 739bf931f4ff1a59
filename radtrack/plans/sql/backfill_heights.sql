WITH usable AS (
  SELECT request_id, latitude, longitude, requested_at,
         CAST(json_extract(body, '$.results[0].elevation') AS DOUBLE) AS elevation
  FROM elevation_replies
  WHERE status_code = 200 AND CASE
    WHEN NOT coalesce(json_valid(body), false) THEN false
    WHEN json_type(body) <> 'OBJECT' THEN false
    WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN false
    WHEN json_array_length(body, '$.results') = 0 THEN false
    ELSE coalesce(json_type(body, '$.results[0].elevation') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false) END
), cached AS (
  SELECT latitude, longitude, elevation, resolved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY resolved_at, elevation) AS rn
    FROM elevation_cache WHERE elevation IS NOT NULL) WHERE rn = 1
), first_reply AS (
  SELECT latitude, longitude, elevation, request_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at, request_id) AS rn
    FROM usable) WHERE rn = 1
), resolved AS (
  SELECT latitude, longitude, elevation FROM cached
  UNION ALL
  SELECT f.latitude, f.longitude, f.elevation FROM first_reply f
  WHERE NOT EXISTS (SELECT 1 FROM cached c WHERE c.latitude = f.latitude AND c.longitude = f.longitude)
)
SELECT d.device_id, d.measurement_day, d.unit, d.latitude, d.longitude,
  CASE WHEN (d.height IS NULL OR isnan(d.height)) AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN r.elevation
       WHEN isnan(d.height) THEN NULL ELSE d.height END AS height,
  d.average_value, d.status
FROM device_days d LEFT JOIN resolved r ON d.latitude = r.latitude AND d.longitude = r.longitude
