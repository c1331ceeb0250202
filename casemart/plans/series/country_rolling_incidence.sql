SELECT s.country, s.report_day, s.cases_7d, 1e5 * s.cases_7d / nullif(population, 0) AS incidence,
       if(earlier.cases_7d > 0, s.cases_7d / earlier.cases_7d, NULL) AS growth
FROM seven_day_sums s
JOIN country_figures USING (country)
LEFT JOIN seven_day_sums earlier ON earlier.country = s.country AND earlier.report_day = s.report_day - 7
