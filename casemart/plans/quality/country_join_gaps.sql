SELECT 'observations' AS side, country, count(*) AS reports,
       count(*) FILTER (confirmed <> 0 OR deaths <> 0 OR active <> 0) AS lost_facts,
       coalesce(sum(confirmed) FILTER (height = 1 AND NOT isnan(lat_) AND NOT isnan(long_)), 0)::BIGINT
           AS lost_confirmed
FROM (
    SELECT *, row_number() OVER (PARTITION BY country, lat_, long_ ORDER BY confirmed DESC) AS height
    FROM observations ANTI JOIN countries USING (country)
)
GROUP BY country
UNION ALL
SELECT 'countries', country, 0, 0, 0 FROM countries ANTI JOIN observations USING (country)
