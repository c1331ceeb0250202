SELECT uuid, report_day, date_id, year, month, day, who_id, pop_loc_id
FROM keyed_observations
WHERE origin = 'snapshot'
