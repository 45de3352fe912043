-- with: obs
SELECT * FROM obs
WHERE wait_time IS NOT NULL AND "timestamp" > TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 2160 HOUR
