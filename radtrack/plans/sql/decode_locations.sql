WITH p AS (
  SELECT *, lower(location) AS h,
    coalesce(regexp_full_match(lower(location), '[0-9a-f]+') AND length(location) >= 10, false) AS ishex
  FROM measurements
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
)
SELECT id, CASE WHEN valid THEN y END AS latitude, CASE WHEN valid THEN x END AS longitude,
  CASE WHEN valid AND has_srid_flag THEN CAST(CASE WHEN sb >= 2147483648 THEN CAST(sb AS BIGINT) - 4294967296 ELSE CAST(sb AS BIGINT) END AS INTEGER) END AS srid,
  valid
FROM pt
