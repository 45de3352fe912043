-- with: obs zones clean
WITH b AS (SELECT min(wait_time)::DOUBLE AS a, max(wait_time)::DOUBLE AS hi FROM clean),
w AS (SELECT a, hi, (hi - a) / 60 AS width FROM b),
binned AS (
  SELECT CASE WHEN w.width = 0 THEN 0
              ELSE least(59, greatest(0, CAST(floor((c.wait_time - w.a) / w.width) AS INTEGER))) END AS bin
  FROM clean c, w)
SELECT s.bin, w.a + s.bin * w.width AS lower, w.a + (s.bin + 1) * w.width AS upper,
       coalesce(n.rows, 0) AS rows
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(60)) s
CROSS JOIN w
LEFT JOIN (SELECT bin, count(*) AS rows FROM binned GROUP BY bin) n ON n.bin = s.bin
