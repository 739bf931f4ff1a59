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
)
SELECT chunk, coalesce(CAST(device_id AS VARCHAR), '') AS device_id, coalesce(unit, '') AS unit,
  coalesce(location, '') AS location, CASE WHEN height IS NULL OR isnan(height) THEN '' WHEN height = 'inf'::DOUBLE THEN '+Inf' WHEN height = '-inf'::DOUBLE THEN '-Inf' ELSE printf('%.2f', height) END AS height,
  strftime(measurement_day, '%Y-%m-%d') AS measurement_day, CASE WHEN average_value IS NULL OR isnan(average_value) THEN '' WHEN average_value = 'inf'::DOUBLE THEN '+Inf' WHEN average_value = '-inf'::DOUBLE THEN '-Inf' ELSE printf('%.2f', average_value) END AS average_value
FROM d
