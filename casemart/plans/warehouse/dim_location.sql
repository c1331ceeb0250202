SELECT DISTINCT pop_loc_id, country, continent, lat_, long_ FROM facts
