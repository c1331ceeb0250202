SELECT coalesce(a.uuid, b.uuid) AS uuid,
       CASE WHEN a.uuid IS NULL THEN 'added' WHEN b.uuid IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       if(a.uuid = b.uuid, concat_ws(',',
           if(a.country IS DISTINCT FROM b.country, 'country', NULL),
           if(a.lat_ IS DISTINCT FROM b.lat_, 'lat_', NULL),
           if(a.long_ IS DISTINCT FROM b.long_, 'long_', NULL),
           if(a.report_date IS DISTINCT FROM b.report_date, 'report_date', NULL),
           if(a.confirmed IS DISTINCT FROM b.confirmed, 'confirmed', NULL),
           if(a.deaths IS DISTINCT FROM b.deaths, 'deaths', NULL),
           if(a.recovered IS DISTINCT FROM b.recovered, 'recovered', NULL),
           if(a.active IS DISTINCT FROM b.active, 'active', NULL),
           if(a.who_region IS DISTINCT FROM b.who_region, 'who_region', NULL)), NULL) AS changed_columns,
       a.confirmed AS old_confirmed, b.confirmed AS new_confirmed
FROM observations a FULL JOIN merged b ON a.uuid = b.uuid
WHERE changed_columns IS DISTINCT FROM ''
