WITH d AS (SELECT DISTINCT device_id, measurement_day FROM device_days),
n AS (SELECT device_id, measurement_day, lead(measurement_day) OVER (PARTITION BY device_id ORDER BY measurement_day) AS nx FROM d)
SELECT device_id, measurement_day AS last_day, nx AS next_day, CAST(nx - measurement_day - 1 AS INTEGER) AS missing_days
FROM n WHERE nx - measurement_day > 1
