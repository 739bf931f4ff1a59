SELECT * FROM measurements
WHERE captured_at >= TIMESTAMP '2012-01-01 00:00:00' AND captured_at <= TIMESTAMP '2012-06-29 00:00:00'
