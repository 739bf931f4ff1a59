SELECT * FROM measurements
WHERE device_id IS NOT NULL OR (height IS NOT NULL AND NOT isnan(height))
