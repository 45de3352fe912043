-- with: obs zones clean ops
, counts AS (SELECT operator, CAST(wait_time AS DOUBLE) AS v, count(*) AS c
             FROM ops GROUP BY operator, wait_time),
groups AS (SELECT operator, count(*) AS n, stddev_samp(CAST(wait_time AS DOUBLE)) AS s,
                  min(CAST(wait_time AS DOUBLE)) AS vmin, max(CAST(wait_time AS DOUBLE)) AS vmax
           FROM ops WHERE wait_time IS NOT NULL GROUP BY operator),
bandwidths AS (SELECT operator, n, s * pow(CAST(n AS DOUBLE), -0.2) AS h, vmin, vmax
               FROM groups WHERE n >= 2 AND s > 0),
points AS (SELECT b.operator, b.n, b.h, CAST(p.point AS INTEGER) AS point,
                  (b.vmin - 2 * b.h) + p.point * ((b.vmax + 2 * b.h) - (b.vmin - 2 * b.h)) / 99 AS x
           FROM bandwidths b, range(0, 100) AS p(point))
SELECT p.operator, p.point, p.x,
       sum(c.c * exp(-((p.x - c.v) ^ 2) / (2 * p.h ^ 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM points p JOIN counts c ON p.operator = c.operator
GROUP BY p.operator, p.point, p.x, p.n, p.h
