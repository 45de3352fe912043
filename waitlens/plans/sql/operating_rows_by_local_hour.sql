-- with: obs zones
SELECT local_hour, count(*) AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM (SELECT hour(timezone(z.timezone, o."timestamp")) AS local_hour
      FROM obs o JOIN zones z ON o.park_name = z.name WHERE o.status = 'OPERATING')
GROUP BY local_hour
