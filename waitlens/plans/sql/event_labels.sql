-- with: obs zones clean
SELECT CASE WHEN regexp_replace(coalesce(evento, ''), '^\s+|\s+$', '', 'g') = '' THEN 'Sin evento'
            ELSE regexp_replace(coalesce(evento, ''), '^\s+|\s+$', '', 'g') END AS event_label,
       count(*) AS rows, avg(wait_time) AS mean_wait
FROM clean GROUP BY 1
