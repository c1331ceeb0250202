SELECT coalesce(strftime(report_date, '%Y-%m'), 'unknown') AS report_month,
       count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
       count(*) FILTER (side = 'out') AS rows_out, count(*) FILTER (side = 'in') AS rows_in,
       rows_out + rows_in > 0 AS rewritten
FROM (
    SELECT 'before' AS side, report_date FROM observations
    UNION ALL SELECT 'after', report_date FROM merged
    UNION ALL SELECT 'out', report_date FROM (SELECT * FROM observations EXCEPT SELECT * FROM merged)
    UNION ALL SELECT 'in', report_date FROM (SELECT * FROM merged EXCEPT SELECT * FROM observations)
)
GROUP BY report_month
