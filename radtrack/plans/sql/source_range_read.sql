WITH ranges AS (
  SELECT k, DATE '2010-01-01' + CAST(180 * k AS INTEGER) AS range_start,
         DATE '2010-01-01' + CAST(180 * (k + 1) AS INTEGER) AS range_end
  FROM range(0, 200) t(k)
  WHERE DATE '2010-01-01' + CAST(180 * k AS INTEGER) < DATE '2027-01-01'
)
SELECT id, device_id, unit, location, CASE WHEN isnan(height) THEN NULL ELSE height END AS height, captured_at,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value, uploaded_at,
  strftime(range_start, '%Y-%m-%d') || '_to_' || strftime(range_end, '%Y-%m-%d') AS chunk
FROM measurements m JOIN ranges
  ON m.captured_at >= CAST(range_start AS TIMESTAMP) AND m.captured_at <= CAST(range_end AS TIMESTAMP)
WHERE device_id IS NOT NULL OR (height IS NOT NULL AND NOT isnan(height))
