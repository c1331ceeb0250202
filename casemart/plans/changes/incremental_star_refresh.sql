SELECT uuid, date_id, who_id, pop_loc_id, confirmed, deaths, recovered, active FROM merged_facts
