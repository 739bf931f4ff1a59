WITH v AS (
  SELECT id, device_id, unit, location, height, captured_at, value, uploaded_at, count(*) AS n FROM measurements GROUP BY ALL),
w AS (SELECT id, count(*) AS value_versions FROM (SELECT DISTINCT id, device_id, unit, location, height, captured_at, value FROM measurements) GROUP BY id)
SELECT id, sum(n) AS copies, count(*) AS versions, any_value(w.value_versions) AS value_versions,
  min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload
FROM v JOIN w USING (id) GROUP BY id HAVING sum(n) >= 2
