SELECT uuid, report_day, country, continent, lat_, long_, confirmed, deaths, recovered, active
FROM facts
WHERE report_day IS NOT NULL AND isfinite(lat_) AND isfinite(long_)
