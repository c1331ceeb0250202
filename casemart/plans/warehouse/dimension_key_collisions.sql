SELECT *, facts * (dimension_rows - 1) AS extra_rows
FROM (
    SELECT 'dim_who_region' AS dimension, who_id AS key_value, count(DISTINCT row(who_region)) AS dimension_rows,
           count(*) AS facts
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'dim_location', pop_loc_id, count(DISTINCT row(country, lat_, long_)), count(*) FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'dim_population', pop_loc_id, count(DISTINCT row(population_2020)), count(*) FROM facts GROUP BY ALL
)
WHERE key_value IS NOT NULL AND dimension_rows > 1
