SELECT uuid, country, lat_, long_, report_day, days_since, new_confirmed, new_deaths, new_recovered
FROM increments
