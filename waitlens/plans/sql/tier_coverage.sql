-- with: obs zones clean
SELECT tier, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean GROUP BY tier
