WITH ranges AS (
  SELECT k, DATE '2010-01-01' + CAST(180 * k AS INTEGER) AS range_start,
         DATE '2010-01-01' + CAST(180 * (k + 1) AS INTEGER) AS range_end
  FROM range(0, 200) t(k)
  WHERE DATE '2010-01-01' + CAST(180 * k AS INTEGER) < DATE '2027-01-01'
)
SELECT m.id, m.device_id, m.captured_at,
  strftime(p.range_start, '%Y-%m-%d') || '_to_' || strftime(p.range_end, '%Y-%m-%d') AS earlier_chunk,
  strftime(r.range_start, '%Y-%m-%d') || '_to_' || strftime(r.range_end, '%Y-%m-%d') AS later_chunk
FROM measurements m JOIN ranges r ON m.captured_at = CAST(r.range_start AS TIMESTAMP)
JOIN ranges p ON p.k = r.k - 1
