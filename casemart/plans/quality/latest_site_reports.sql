SELECT country, lat_, long_, report_day, uuid, confirmed, deaths, recovered, active, versions, conflicting
FROM sited
JOIN (
    SELECT max(uuid) AS uuid, count(*) AS versions,
           count(DISTINCT row(confirmed, deaths, recovered, active)) > 1 AS conflicting
    FROM sited
    WHERE report_day IS NOT NULL
    GROUP BY country, lat_, long_, report_day
) USING (uuid)
