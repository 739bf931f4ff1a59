SELECT unit, count(*) AS rows, count(DISTINCT device_id) AS devices,
  min(captured_at) AS first_captured, max(captured_at) AS last_captured, count(*) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS valued
FROM measurements GROUP BY unit
