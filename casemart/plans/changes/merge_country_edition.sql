WITH merged_countries AS (
    SELECT coalesce(e.country, c.country) AS country,
           if(e.country IS NULL, c.continent, e.continent) AS continent,
           if(e.country IS NULL, c.population_2020, e.population_2020) AS population_2020,
           CASE WHEN c.country IS NULL THEN 'added'
                WHEN e.country IS NULL THEN 'absent'
                WHEN c.continent IS DISTINCT FROM e.continent
                     OR c.population_2020 IS DISTINCT FROM e.population_2020 THEN 'revised'
                ELSE 'same' END AS status
    FROM countries c FULL JOIN country_edition e ON c.country = e.country
)
SELECT *, (
    SELECT count(*)
    FROM observations o
    WHERE o.country = m.country AND status IN ('added', 'revised') AND (confirmed <> 0 OR deaths <> 0 OR active <> 0)
) AS facts_touched
FROM merged_countries m
