WITH dd AS (SELECT DISTINCT * FROM device_days), steps AS (
  SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo,
    lag(CASE WHEN isnan(height) THEN NULL ELSE height END) OVER w AS ph, row_number() OVER w AS i
  FROM dd WINDOW w AS (PARTITION BY device_id ORDER BY measurement_day, latitude NULLS FIRST, longitude NULLS FIRST, height NULLS FIRST, average_value NULLS FIRST, unit NULLS FIRST, status NULLS FIRST)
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
labelled AS (SELECT *, CASE WHEN marked AND (i - anchor) % 2 = 1 THEN p ELSE raw_status END AS smoothed FROM an)
SELECT device_id, measurement_day, latitude, longitude, height, raw_status FROM labelled
