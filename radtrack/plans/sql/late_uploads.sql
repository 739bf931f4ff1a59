SELECT id, device_id, captured_at, uploaded_at,
  CAST(floor((epoch_us(uploaded_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM measurements WHERE captured_at IS NOT NULL AND uploaded_at IS NOT NULL
  AND uploaded_at > captured_at + INTERVAL 7 DAY
