-- with: obs zones clean
SELECT count(*) AS rows, count(DISTINCT park_name) AS parks, count(DISTINCT ride_name) AS ride_names,
       count(DISTINCT country) AS countries, count(DISTINCT continent) AS continents,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days,
       min(CAST("timestamp" AS DATE)) AS first_date, max(CAST("timestamp" AS DATE)) AS last_date
FROM clean
