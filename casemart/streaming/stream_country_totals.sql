SELECT country, count(*) AS sites, sum(confirmed)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       max(report_day) AS latest_day, (rank() OVER (ORDER BY sum(confirmed) DESC))::INT AS place
FROM increments
WHERE next_day IS NULL
GROUP BY country
