SELECT uuid, date_id, who_id, pop_loc_id, confirmed, deaths, recovered, active
FROM keyed_reports
WHERE origin = 'files' AND country IN (SELECT country FROM country_edition)
