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
), c AS (
  SELECT latitude, longitude, elevation, 'reply' AS src FROM usable
  UNION ALL SELECT latitude, longitude, elevation, 'cache' AS src FROM elevation_cache WHERE elevation IS NOT NULL)
SELECT latitude, longitude, count(*) AS answers, count(DISTINCT elevation) AS distinct_values,
  min(elevation) AS min_elevation, max(elevation) AS max_elevation,
  CASE WHEN count(DISTINCT src) = 2 THEN 'both' ELSE min(src) END AS sources
FROM c GROUP BY latitude, longitude HAVING count(DISTINCT elevation) >= 2
