WITH p AS (
  SELECT request_id, latitude, longitude, status_code, body,
    CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'OBJECT' THEN false
         ELSE coalesce(json_type(body, '$.results') = 'ARRAY', false) END AS has_list
  FROM elevation_replies
), q AS (
  SELECT *, CASE WHEN has_list THEN json_array_length(body, '$.results') END AS n,
    CASE WHEN has_list THEN json_type(body, '$.results[0].elevation') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') END AS numeric
  FROM p)
SELECT request_id, latitude, longitude,
  CASE WHEN status_code <> 200 THEN 'http_error' WHEN NOT has_list THEN 'bad_body' WHEN n = 0 THEN 'empty'
       WHEN NOT coalesce(numeric, false) THEN 'no_elevation' ELSE 'ok' END AS outcome,
  CASE WHEN status_code = 200 AND has_list AND n > 0 AND numeric
       THEN CAST(json_extract(body, '$.results[0].elevation') AS DOUBLE) END AS elevation,
  CAST(n AS INTEGER) AS result_count
FROM q
