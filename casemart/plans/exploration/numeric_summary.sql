WITH numbers AS (
    SELECT column_name, nullif(x, 'NaN') AS x
    FROM (SELECT COLUMNS(* EXCLUDE (country, report_date, who_region))::DOUBLE FROM observations)
    UNPIVOT (x FOR column_name IN (uuid, lat_, long_, confirmed, deaths, recovered, active))
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean,
       if(bool_and(isfinite(x)) OR count(x) < 2, stddev_samp(x) FILTER (isfinite(x)), 'NaN') AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM unnest(['uuid', 'lat_', 'long_', 'confirmed', 'deaths', 'recovered', 'active']) wanted(column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
