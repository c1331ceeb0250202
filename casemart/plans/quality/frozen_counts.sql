WITH runs AS (
    SELECT *, lead(confirmed) OVER site AS next_count,
           row_number() OVER site
           - row_number() OVER (PARTITION BY country, lat_, long_, confirmed ORDER BY report_day) AS run
    FROM readings
    WINDOW site AS (PARTITION BY country, lat_, long_ ORDER BY report_day)
)
SELECT country, lat_, long_, confirmed, min(report_day) AS first_day, max(report_day) AS last_day,
       count(*) AS readings, max(next_count)::BIGINT - confirmed AS catch_up
FROM runs
WHERE confirmed > 0
GROUP BY country, lat_, long_, confirmed, run
HAVING count(*) >= 4 AND catch_up >= 20
