SELECT device_id, count(*) AS readings, count(DISTINCT id) AS distinct_ids,
  count(DISTINCT CAST(captured_at AS DATE)) AS days, min(captured_at) AS first_captured, max(captured_at) AS last_captured,
  count(DISTINCT unit) AS units, count(*) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS valued
FROM measurements WHERE device_id IS NOT NULL GROUP BY device_id
