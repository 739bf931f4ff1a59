WITH s AS (
  SELECT device_id, captured_at, (value IS NOT NULL AND NOT isnan(value)) AS v,
    CASE WHEN lag(captured_at) OVER w IS NULL OR captured_at - lag(captured_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
  FROM measurements WHERE device_id IS NOT NULL AND captured_at IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY captured_at)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY device_id ORDER BY captured_at, nw DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT device_id, min(captured_at) AS session_start, max(captured_at) AS session_end, count(*) AS readings,
  count(*) FILTER (WHERE v) AS valued
FROM g GROUP BY device_id, sid
