SELECT device_id, unit, location, height, measurement_day,
  count(DISTINCT source_file) AS files, count(*) AS rows, count(DISTINCT average_value) AS averages,
  list_sort(list(DISTINCT source_file)) AS file_list
FROM daily_chunks GROUP BY device_id, unit, location, height, measurement_day
HAVING count(DISTINCT source_file) >= 2
