-- Coordinates are told apart by their text too, since 0.0 and -0.0 are equal numbers.
WITH wanted AS (
    SELECT DISTINCT latitude::VARCHAR AS a, longitude::VARCHAR AS o
    FROM device_days WHERE (height IS NULL OR isnan(height)) AND latitude IS NOT NULL AND longitude IS NOT NULL
), open_keys AS (
    SELECT * FROM wanted WHERE (a, o) NOT IN (SELECT (latitude::VARCHAR, longitude::VARCHAR) FROM elevation_cache WHERE elevation IS NOT NULL)
), first_reply AS (
    SELECT latitude::VARCHAR AS a, longitude::VARCHAR AS o, request_id, status_code, body
    FROM elevation_replies QUALIFY row_number() OVER (PARTITION BY a, o ORDER BY requested_at, request_id) = 1
), parsed AS (
    SELECT k.a, k.o, request_id, status_code, body, CASE WHEN status_code = 200 AND json_valid(body) THEN body::JSON END AS j
    FROM open_keys k LEFT JOIN first_reply r USING (a, o)
)
SELECT a::DOUBLE AS latitude, o::DOUBLE AS longitude, request_id, status_code, body,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'
                 AND json_type(j, '$.results[0].elevation') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN (j ->> '$.results[0].elevation')::DOUBLE END AS elevation
FROM parsed
