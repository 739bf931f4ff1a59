SELECT device_id, CAST(captured_at AS DATE) AS measurement_day, count(DISTINCT unit) AS unit_count,
  list_sort(list(DISTINCT unit)) AS unit_list, count(*) AS readings
FROM measurements WHERE device_id IS NOT NULL AND unit IS NOT NULL
GROUP BY device_id, CAST(captured_at AS DATE) HAVING count(DISTINCT unit) >= 2
