-- with: obs
SELECT park_name, status, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY park_name) AS pct
FROM obs GROUP BY park_name, status
