-- with: obs zones clean ops cal flags
SELECT category, rows, 100.0 * rows / total AS pct
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE has_stored AND has_calendar) AS both_,
             count(*) FILTER (WHERE has_stored AND NOT has_calendar) AS stored_only,
             count(*) FILTER (WHERE NOT has_stored AND has_calendar) AS calendar_only,
             count(*) FILTER (WHERE NOT has_stored AND NOT has_calendar) AS neither,
             count(*) FILTER (WHERE has_any) AS either
      FROM flags)
UNPIVOT (rows FOR category IN (both_ AS 'both', stored_only AS 'stored_only',
                               calendar_only AS 'calendar_only', neither AS 'neither',
                               either AS 'either'))
