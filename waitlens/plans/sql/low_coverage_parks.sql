-- with: obs zones clean
SELECT park_name, count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM clean GROUP BY park_name HAVING count(DISTINCT CAST("timestamp" AS DATE)) < 50
ORDER BY days, park_name
