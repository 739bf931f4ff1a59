SELECT device_id, date_trunc('hour', captured_at) AS window_start,
  date_trunc('hour', captured_at) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
  count(*) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS valued, avg(value) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS mean_value,
  max(value) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS max_value
FROM measurements WHERE device_id IS NOT NULL AND captured_at IS NOT NULL GROUP BY ALL
