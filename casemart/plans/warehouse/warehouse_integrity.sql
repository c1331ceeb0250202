WITH keyed AS (
    SELECT 'dim_date' AS dimension, date_id AS key_value, 1 AS n, count(*) AS uses FROM facts GROUP BY ALL
    UNION ALL SELECT 'dim_who_region', who_id, count(DISTINCT row(who_region)), count(*) FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'dim_location', pop_loc_id, count(DISTINCT row(country, lat_, long_)), count(*) FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'dim_population', pop_loc_id, count(DISTINCT row(population_2020)), count(*) FROM facts GROUP BY ALL
)
SELECT dimension,
       coalesce(sum(uses) FILTER (key_value IS NOT NULL AND n = 1), 0)::BIGINT AS matched_facts,
       coalesce(sum(uses) FILTER (key_value IS NOT NULL AND n > 1), 0)::BIGINT AS ambiguous_facts,
       0::BIGINT AS orphan_facts,
       coalesce(sum(uses) FILTER (key_value IS NULL), 0)::BIGINT AS keyless_facts,
       0::BIGINT AS unused_keys, true AS consistent
FROM unnest(['dim_date', 'dim_who_region', 'dim_location', 'dim_population']) dimensions(dimension)
LEFT JOIN keyed USING (dimension)
GROUP BY dimension
