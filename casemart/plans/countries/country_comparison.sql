SELECT country, continent, population, confirmed, 1e5 * confirmed / nullif(population, 0) AS per_100k,
       (rank() OVER (ORDER BY confirmed DESC))::INT AS place
FROM fact_totals
