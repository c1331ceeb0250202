SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS scope,
       continent, country, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(population)::BIGINT AS population,
       1e6 * sum(confirmed) FILTER (population > 0) / nullif(sum(population), 0) AS cases_per_million
FROM fact_totals
GROUP BY ROLLUP (continent, country)
HAVING count(*) > 0
