-- with: obs zones clean ops
SELECT o.operator, d.weekday_num, coalesce(g.rows, 0) AS rows, g.median_wait
FROM (SELECT DISTINCT operator FROM ops) o
CROSS JOIN (SELECT range AS weekday_num FROM range(7)) d
LEFT JOIN (SELECT operator, isodow(CAST("timestamp" AS DATE)) - 1 AS weekday_num, count(*) AS rows,
                  quantile_cont(wait_time, 0.5) AS median_wait
           FROM ops GROUP BY ALL) g
  ON g.operator = o.operator AND g.weekday_num = d.weekday_num
