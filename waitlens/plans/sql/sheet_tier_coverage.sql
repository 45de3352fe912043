-- with: obs zones clean
SELECT s.sheet_tier AS tier, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean c
LEFT JOIN (SELECT sp, sr,
                  min(CAST(tier
                           AS INTEGER)) AS sheet_tier
           FROM (SELECT regexp_replace(park_name, '^\s+|\s+$', '', 'g') AS sp,
                        regexp_replace(ride_name, '^\s+|\s+$', '', 'g') AS sr, tier
                 FROM tier_sheet) AS trimmed
           GROUP BY sp, sr) s
  ON regexp_replace(c.park_name, '^\s+|\s+$', '', 'g') = s.sp
 AND regexp_replace(c.ride_name, '^\s+|\s+$', '', 'g') = s.sr
GROUP BY s.sheet_tier
