WITH steps AS (
    SELECT *, report_day - lag(report_day) OVER (PARTITION BY country, lat_, long_ ORDER BY report_day) AS gap
    FROM sited
    WHERE report_day IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY country, lat_, long_ ORDER BY report_day) AS spell FROM steps
)
SELECT country, lat_, long_, min(report_day) AS first_day, max(report_day) AS last_day, count(*) AS reports,
       max(confirmed) AS max_confirmed
FROM spells
GROUP BY country, lat_, long_, spell
