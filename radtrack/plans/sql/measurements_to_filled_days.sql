WITH ranges AS (
  SELECT k, DATE '2010-01-01' + CAST(180 * k AS INTEGER) AS range_start,
         DATE '2010-01-01' + CAST(180 * (k + 1) AS INTEGER) AS range_end
  FROM range(0, 200) t(k)
  WHERE DATE '2010-01-01' + CAST(180 * k AS INTEGER) < DATE '2027-01-01'
),
m AS (
  SELECT device_id, unit, location, CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, captured_at
  FROM measurements
  WHERE device_id IS NOT NULL OR (height IS NOT NULL AND NOT isnan(height))
), d AS (
  SELECT strftime(range_start, '%Y-%m-%d') || '_to_' || strftime(range_end, '%Y-%m-%d') AS chunk,
         device_id, unit, location, height, CAST(captured_at AS DATE) AS measurement_day, avg(value) AS average_value
  FROM m JOIN ranges ON m.captured_at >= CAST(range_start AS TIMESTAMP) AND m.captured_at <= CAST(range_end AS TIMESTAMP)
  GROUP BY ALL
),
extract_rows AS (
  SELECT 'measurements_' || chunk || '.csv' AS source_file, coalesce(CAST(device_id AS VARCHAR), '') AS device_id, coalesce(unit, '') AS unit,
  coalesce(location, '') AS location, CASE WHEN height IS NULL OR isnan(height) THEN '' WHEN height = 'inf'::DOUBLE THEN '+Inf' WHEN height = '-inf'::DOUBLE THEN '-Inf' ELSE printf('%.2f', height) END AS height,
  strftime(measurement_day, '%Y-%m-%d') AS measurement_day, CASE WHEN average_value IS NULL OR isnan(average_value) THEN '' WHEN average_value = 'inf'::DOUBLE THEN '+Inf' WHEN average_value = '-inf'::DOUBLE THEN '-Inf' ELSE printf('%.2f', average_value) END AS average_value
  FROM d
),
typed AS (
  SELECT source_file, (CASE WHEN NOT (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(device_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(device_id) AS DECIMAL(38, 6))) AS BIGINT) END) AS device_id, (CASE WHEN NOT (unit IS NULL OR unit IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) THEN unit END) AS unit, (CASE WHEN NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) THEN location END) AS location,
    (CASE WHEN NOT (height IS NULL OR height IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(height, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(height) AS DOUBLE) END) AS height, (CASE WHEN NOT (measurement_day IS NULL OR measurement_day IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(measurement_day, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(measurement_day, '%Y-%m-%d') AS DATE) END) AS measurement_day, (CASE WHEN NOT (average_value IS NULL OR average_value IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(average_value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(average_value) AS DOUBLE) END) AS average_value
  FROM extract_rows
), keyed AS (SELECT * FROM typed WHERE device_id IS NOT NULL AND measurement_day IS NOT NULL), p AS (
  SELECT *, lower(location) AS h,
    coalesce(regexp_full_match(lower(location), '[0-9a-f]+') AND length(location) >= 10, false) AS ishex
  FROM keyed
), t AS (
  SELECT *, substr(h, 1, 2) AS bo,
    CASE WHEN ishex THEN CAST('0x' || CASE WHEN substr(h, 1, 2) = '01' THEN substr(substr(h, 3, 8), 7, 2) || substr(substr(h, 3, 8), 5, 2) || substr(substr(h, 3, 8), 3, 2) || substr(substr(h, 3, 8), 1, 2)
                                          ELSE substr(h, 3, 8) END AS UBIGINT) END AS tw
  FROM p
), f AS (
  SELECT *, (tw & 536870911) AS base, (tw & 536870912) <> 0 AS has_srid_flag,
    (tw & 2147483648) <> 0 OR (tw & 536870911) IN (1001, 3001) AS zf,
    (tw & 1073741824) <> 0 OR (tw & 536870911) IN (2001, 3001) AS mf
  FROM t
), g AS (
  SELECT *, CASE WHEN has_srid_flag THEN 18 ELSE 10 END AS header,
    coalesce(ishex AND bo IN ('00', '01') AND base IN (1, 1001, 2001, 3001)
      AND length(h) = CASE WHEN has_srid_flag THEN 18 ELSE 10 END + 16 * (2 + CAST(zf AS INTEGER) + CAST(mf AS INTEGER)),
      false) AS shaped
  FROM f
), w AS (
  SELECT *,
    CASE WHEN shaped THEN substr(h, header + 1, 16) END AS xh, CASE WHEN shaped THEN substr(h, header + 17, 16) END AS yh,
    CASE WHEN shaped AND has_srid_flag THEN substr(h, 11, 8) END AS sh
  FROM g
), b AS (
  SELECT *,
    CAST('0x' || CASE WHEN bo = '01' THEN substr(xh, 15, 2) || substr(xh, 13, 2) || substr(xh, 11, 2) || substr(xh, 9, 2) || substr(xh, 7, 2) || substr(xh, 5, 2) || substr(xh, 3, 2) || substr(xh, 1, 2) ELSE xh END AS UBIGINT) AS xb,
    CAST('0x' || CASE WHEN bo = '01' THEN substr(yh, 15, 2) || substr(yh, 13, 2) || substr(yh, 11, 2) || substr(yh, 9, 2) || substr(yh, 7, 2) || substr(yh, 5, 2) || substr(yh, 3, 2) || substr(yh, 1, 2) ELSE yh END AS UBIGINT) AS yb,
    CAST('0x' || CASE WHEN bo = '01' THEN substr(sh, 7, 2) || substr(sh, 5, 2) || substr(sh, 3, 2) || substr(sh, 1, 2) ELSE sh END AS UBIGINT) AS sb
  FROM w
), xy AS (SELECT *, (CASE WHEN ((xb >> 52) & 2047) = 2047 THEN NULL WHEN ((xb >> 52) & 2047) = 0 THEN CAST(xb & 4503599627370495 AS DOUBLE) * pow(2.0, -1074) ELSE CAST((xb & 4503599627370495) + 4503599627370496 AS DOUBLE) * pow(2.0, CAST(((xb >> 52) & 2047) AS INTEGER) - 1075) END * CASE WHEN (xb >> 63) = 1 THEN -1.0 ELSE 1.0 END) AS x, (CASE WHEN ((yb >> 52) & 2047) = 2047 THEN NULL WHEN ((yb >> 52) & 2047) = 0 THEN CAST(yb & 4503599627370495 AS DOUBLE) * pow(2.0, -1074) ELSE CAST((yb & 4503599627370495) + 4503599627370496 AS DOUBLE) * pow(2.0, CAST(((yb >> 52) & 2047) AS INTEGER) - 1075) END * CASE WHEN (yb >> 63) = 1 THEN -1.0 ELSE 1.0 END) AS y FROM b),
pt AS (
  SELECT *, coalesce(shaped AND abs(y) <= 90 AND abs(x) <= 180, false) AS valid FROM xy
), summary AS (
  SELECT device_id, measurement_day, min(unit) AS unit, quantile_cont(y, 0.5) AS latitude,
    quantile_cont(x, 0.5) AS longitude, quantile_cont(height, 0.5) AS height, avg(average_value) AS average_value,
    count(*) AS rows
  FROM pt WHERE valid GROUP BY device_id, measurement_day
), steps AS (
  SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo,
    lag(CASE WHEN isnan(height) THEN NULL ELSE height END) OVER w AS ph, row_number() OVER w AS i
  FROM summary WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day)
), raw AS (
  SELECT *, CASE WHEN i = 1 THEN 'Stationary'
    WHEN coalesce(sqrt(pow(((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(pla)), 2))) * cos(radians(pla)) * cos(radians(plo))) - ((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2))) * cos(radians(latitude)) * cos(radians(longitude))), 2) + pow(((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(pla)), 2))) * cos(radians(pla)) * sin(radians(plo))) - ((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2))) * cos(radians(latitude)) * sin(radians(longitude))), 2) + pow(((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(pla)), 2))) * 0.9933056200098587 * sin(radians(pla))) - ((6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2))) * 0.9933056200098587 * sin(radians(latitude))), 2)) > 20.0, false) OR coalesce(abs(CASE WHEN isnan(height) THEN NULL ELSE height END - ph) > 5.0, false)
    THEN 'Moving' ELSE 'Stationary' END AS raw_status
  FROM steps
), nb AS (
  SELECT *, lag(raw_status) OVER w AS p, lead(raw_status) OVER w AS n
  FROM raw WINDOW w AS (PARTITION BY device_id ORDER BY i)
), mk AS (SELECT *, coalesce(p = n AND raw_status <> p, false) AS marked FROM nb),
an AS (SELECT *, max(CASE WHEN NOT marked THEN i END) OVER (PARTITION BY device_id ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor FROM mk),
labelled AS (SELECT *, CASE WHEN marked AND (i - anchor) % 2 = 1 THEN p ELSE raw_status END AS smoothed FROM an),
labelled_days AS (
  SELECT device_id, measurement_day, unit, latitude, longitude, height, average_value, smoothed AS status FROM labelled
),
usable AS (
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
FROM labelled_days d LEFT JOIN resolved r ON d.latitude = r.latitude AND d.longitude = r.longitude
