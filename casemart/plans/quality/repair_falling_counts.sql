SELECT uuid, report_day, confirmed, min(confirmed) OVER onward AS repaired, (new_confirmed < 0) IS TRUE AS is_correction
FROM increments
WINDOW onward AS (PARTITION BY country, lat_, long_ ORDER BY report_day
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
