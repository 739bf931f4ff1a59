WITH v AS (
  SELECT device_id, measurement_day, unit, latitude, longitude, height, average_value, status, count(*) AS n
  FROM device_days GROUP BY ALL)
SELECT device_id, measurement_day, sum(n) AS rows, count(*) AS versions, count(DISTINCT status) AS statuses
FROM v GROUP BY device_id, measurement_day HAVING sum(n) >= 2
