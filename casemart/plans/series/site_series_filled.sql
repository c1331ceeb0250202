SELECT country, lat_, long_, calendar_day AS report_day, confirmed,
       last_value(deaths IGNORE NULLS) OVER site AS deaths, last_value(recovered IGNORE NULLS) OVER site AS recovered,
       (calendar_day - i.report_day)::INT AS age_days
FROM increments i
JOIN reading_days ON calendar_day >= i.report_day AND calendar_day < coalesce(next_day, i.report_day + 1)
WINDOW site AS (PARTITION BY country, lat_, long_ ORDER BY calendar_day)
