-- with: obs zones clean ops
SELECT 'continent' AS grouping, continent AS value, count(DISTINCT park_name) AS parks FROM ops GROUP BY continent
UNION ALL
SELECT 'operator', operator, count(DISTINCT park_name) FROM ops GROUP BY operator
