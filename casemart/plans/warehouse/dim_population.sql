SELECT DISTINCT pop_loc_id, population_2020 FROM facts
