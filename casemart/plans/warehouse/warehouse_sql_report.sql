SELECT who_id, year, month, regions, count(*) AS facts, count(DISTINCT report_day) AS report_days,
       max(confirmed) AS max_confirmed, max(deaths) AS max_deaths
FROM facts
JOIN (SELECT who_id, string_agg(DISTINCT who_region, '|' ORDER BY who_region) AS regions FROM facts GROUP BY ALL)
    USING (who_id)
WHERE report_day IS NOT NULL
GROUP BY ALL
