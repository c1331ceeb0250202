SELECT uuid, country, report_day, new_confirmed AS new_cases, (median(new_confirmed) OVER recent)::BIGINT AS baseline
FROM increments
WINDOW recent AS (PARTITION BY country, lat_, long_ ORDER BY report_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(new_confirmed) OVER recent = 7 AND new_cases >= 20 AND new_cases > 5 * baseline
