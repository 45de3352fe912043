-- with: obs zones clean
WITH flagged AS (
  SELECT coalesce(o.wait_time <= 300, false) AS capped_ok, z.timezone IS NOT NULL AS located
  FROM obs o LEFT JOIN zones z ON o.park_name = z.name),
counts AS (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE NOT capped_ok) AS removed_by_cap,
         count(*) FILTER (WHERE capped_ok AND NOT located) AS removed_by_missing_local_hour,
         count(*) FILTER (WHERE capped_ok AND located) AS kept
  FROM flagged)
SELECT rows_in, removed_by_cap, removed_by_missing_local_hour,
       kept - (SELECT count(*) FROM clean) AS removed_by_duplicates,
       (SELECT count(*) FROM clean) AS rows_out
FROM counts
