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
), res AS (
  SELECT DISTINCT latitude, longitude FROM (
    SELECT latitude, longitude FROM elevation_cache WHERE elevation IS NOT NULL
    UNION ALL SELECT latitude, longitude FROM usable))
SELECT d.device_id, count(*) AS rows,
  count(*) FILTER (WHERE (d.height IS NULL OR isnan(d.height))) AS missing,
  count(*) FILTER (WHERE (d.height IS NULL OR isnan(d.height)) AND r.latitude IS NOT NULL) AS fillable,
  count(*) FILTER (WHERE (d.height IS NULL OR isnan(d.height))) - count(*) FILTER (WHERE (d.height IS NULL OR isnan(d.height)) AND r.latitude IS NOT NULL) AS remaining,
  count(*) FILTER (WHERE (d.height IS NULL OR isnan(d.height)) AND (d.latitude IS NULL OR d.longitude IS NULL)) AS no_coordinate
FROM device_days d LEFT JOIN res r ON d.latitude = r.latitude AND d.longitude = r.longitude
GROUP BY d.device_id
