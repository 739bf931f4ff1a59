SELECT device_id, date_trunc('day', captured_at) - to_days(CAST(k AS INTEGER)) AS window_start,
  count(*) AS readings, count(*) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS valued, avg(value) FILTER (WHERE (value IS NOT NULL AND NOT isnan(value))) AS mean_value
FROM measurements, range(0, 7) t(k) WHERE device_id IS NOT NULL AND captured_at IS NOT NULL GROUP BY ALL
