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
), a AS (
  SELECT r.latitude, r.longitude, r.requested_at, r.request_id, f.requested_at AS fs, f.request_id AS fid
  FROM elevation_replies r LEFT JOIN first_reply f USING (latitude, longitude))
SELECT latitude, longitude, count(*) AS attempts, bool_or(fs IS NOT NULL) AS resolved,
  min(requested_at) AS first_request, min(fs) AS first_success,
  count(*) FILTER (WHERE fs IS NULL OR requested_at < fs OR (requested_at = fs AND request_id < fid)) AS failures_before
FROM a GROUP BY latitude, longitude
