SELECT r.park_id, r.ride_id, r.ride_name, s.sheet_tier
FROM rides r JOIN parks p ON r.park_id = p.park_id
LEFT JOIN (SELECT sp, sr,
                  min(CAST(tier
                           AS INTEGER)) AS sheet_tier
           FROM (SELECT regexp_replace(park_name, '^\s+|\s+$', '', 'g') AS sp,
                        regexp_replace(ride_name, '^\s+|\s+$', '', 'g') AS sr, tier
                 FROM tier_sheet) AS trimmed
           GROUP BY sp, sr) s
  ON regexp_replace(p.park_name, '^\s+|\s+$', '', 'g') = s.sp
 AND regexp_replace(r.ride_name, '^\s+|\s+$', '', 'g') = s.sr
