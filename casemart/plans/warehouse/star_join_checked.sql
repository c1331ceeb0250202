WITH matches AS (
    SELECT *, (date_id IS NOT NULL)::INT AS dates,
           if(who_id IS NULL, 0, count(DISTINCT row(who_region)) OVER (PARTITION BY who_id)) AS regions,
           if(pop_loc_id IS NULL, 0, count(DISTINCT row(country, lat_, long_)) OVER place) AS places,
           if(pop_loc_id IS NULL, 0, count(DISTINCT row(population_2020)) OVER place) AS populations
    FROM facts
    WINDOW place AS (PARTITION BY pop_loc_id)
)
SELECT uuid, report_day, if(regions = 1, who_region, NULL) AS who_region, if(places = 1, country, NULL) AS country,
       if(places = 1, lat_, NULL) AS lat_, if(places = 1, long_, NULL) AS long_,
       if(populations = 1, population_2020, NULL) AS population_2020,
       dates * regions * places * populations AS joined_rows
FROM matches
