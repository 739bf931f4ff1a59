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
), first_reply AS (
  SELECT latitude, longitude, elevation, request_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY requested_at, request_id) AS rn
    FROM usable) WHERE rn = 1
),
counts AS (SELECT latitude, longitude, count(*) AS replies FROM elevation_replies GROUP BY ALL)
SELECT f.latitude, f.longitude, f.elevation, f.request_id, f.requested_at AS resolved_at, c.replies
FROM first_reply f JOIN counts c USING (latitude, longitude)
