SELECT country, lat_, long_, confirmed, deaths, recovered, active, who_region, uuid, date_id, year, month, day,
       who_id, continent, population_2020, pop_loc_id
FROM facts
