SELECT report_day, country, continent, lat_, long_, count(*) OVER marker AS reports,
       confirmed, deaths, recovered, active
FROM facts
WHERE report_day IS NOT NULL AND isfinite(lat_) AND isfinite(long_)
WINDOW marker AS (PARTITION BY report_day, country, lat_, long_)
QUALIFY uuid = max(uuid) OVER marker
