WITH reached AS (
    SELECT *, min(first_day) OVER (PARTITION BY country) AS country_day FROM site_peaks WHERE first_day IS NOT NULL
),
daily AS (
    SELECT continent, first_day AS report_day, count(*) AS new_sites,
           count(DISTINCT country) FILTER (first_day = country_day) AS new_countries
    FROM reached JOIN countries USING (country)
    GROUP BY ALL
)
SELECT *, (sum(new_sites) OVER so_far)::BIGINT AS total_sites,
       (sum(new_countries) OVER so_far)::BIGINT AS total_countries
FROM daily
WINDOW so_far AS (PARTITION BY continent ORDER BY report_day)
