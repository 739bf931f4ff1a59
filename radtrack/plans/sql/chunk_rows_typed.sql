SELECT source_file, (CASE WHEN NOT (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(device_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(device_id) AS DECIMAL(38, 6))) AS BIGINT) END) AS device_id, (CASE WHEN NOT (unit IS NULL OR unit IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) THEN unit END) AS unit, (CASE WHEN NOT (location IS NULL OR location IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) THEN location END) AS location,
  (CASE WHEN NOT (height IS NULL OR height IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(height, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(height) AS DOUBLE) END) AS height,
  CASE WHEN NOT (measurement_day IS NULL OR measurement_day IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(measurement_day, '^\d{4}-\d{2}-\d{2}$')
       THEN CAST(try_strptime(measurement_day, '%Y-%m-%d') AS DATE) END AS measurement_day,
  (CASE WHEN NOT (average_value IS NULL OR average_value IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(average_value, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(average_value) AS DOUBLE) END) AS average_value
FROM daily_chunks
