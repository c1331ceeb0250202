SELECT report_date::DATE AS report_day, count(*) AS source_rows,
       count(*) FILTER (is_empty) AS dropped_empty,
       count(*) FILTER (NOT is_empty AND NOT is_fact) AS dropped_unmatched,
       count(*) FILTER (is_fact) AS facts,
       count(*) FILTER (is_empty AND recovered <> 0) AS recovered_only,
       count(*) FILTER (is_fact AND (isnan(lat_) OR isnan(long_)) IS NOT FALSE) AS facts_unplaced
FROM (
    SELECT *, (confirmed <> 0 OR deaths <> 0 OR active <> 0) IS NOT TRUE AS is_empty,
           uuid IN (SELECT uuid FROM facts) AS is_fact
    FROM observations
)
GROUP BY ALL
