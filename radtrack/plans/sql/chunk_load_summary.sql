SELECT count(DISTINCT source_file) AS files, count(*) AS rows,
  count(*) FILTER (WHERE (height IS NULL OR height IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None'))) AS missing_height,
  count(*) FILTER (WHERE (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None'))) AS missing_device,
  count(*) FILTER (WHERE NOT (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None'))
                   AND lower(trim(device_id)) IN ('inf', '-inf', '+inf', 'infinity', '-infinity', '+infinity'))
    AS infinite_device,
  count(*) FILTER (WHERE NOT (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) 
                   AND NOT (regexp_matches(device_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                            AND coalesce(isfinite(TRY_CAST(trim(device_id) AS DOUBLE)), false))) AS bad_device
FROM daily_chunks
