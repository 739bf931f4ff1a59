SELECT device_id, CAST(date_trunc('month', captured_at) AS DATE) AS month, count(*) AS n,
  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90, min(value) AS min_value, max(value) AS max_value
FROM measurements WHERE device_id IS NOT NULL AND captured_at IS NOT NULL AND (value IS NOT NULL AND NOT isnan(value))
GROUP BY ALL
