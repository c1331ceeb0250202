SELECT country, lat_, long_, report_day AS last_day,
       lead(report_day) OVER (PARTITION BY country, lat_, long_ ORDER BY report_day) AS next_day,
       coalesce(next_day - last_day - 1, max(report_day) OVER () - last_day)::INT AS silent_days
FROM (SELECT DISTINCT country, lat_, long_, report_day FROM sited WHERE report_day IS NOT NULL)
QUALIFY silent_days >= 7
