-- with: obs zones clean ops
SELECT operator, count(*) AS rows, count(DISTINCT park_name) AS parks,
       count(DISTINCT ride_name) AS ride_names, count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM ops GROUP BY operator ORDER BY rows DESC, operator
