SELECT device_id AS device_id_text, (CASE WHEN NOT (device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None')) AND regexp_matches(device_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(device_id) AS DECIMAL(38, 6))) AS BIGINT) END) AS device_id, count(*) AS rows
FROM daily_chunks GROUP BY device_id
