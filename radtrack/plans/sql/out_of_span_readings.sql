SELECT id, device_id, captured_at, uploaded_at,
  CASE WHEN captured_at < TIMESTAMP '2010-01-01 00:00:00' THEN 'before_origin' ELSE 'after_upload' END AS problem
FROM measurements WHERE captured_at < TIMESTAMP '2010-01-01 00:00:00'
  OR (captured_at IS NOT NULL AND uploaded_at IS NOT NULL AND uploaded_at < captured_at)
