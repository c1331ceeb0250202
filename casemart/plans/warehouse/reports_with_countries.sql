SELECT country, o.* EXCLUDE (country), continent, population_2020
FROM observations o JOIN countries USING (country)
