-- with: obs
SELECT * FROM obs
