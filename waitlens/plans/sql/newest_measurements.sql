-- with: obs
SELECT * FROM obs ORDER BY "timestamp" DESC, measurement_id DESC LIMIT 10
