SELECT uuid, rule_name
FROM (
    SELECT uuid,
           coalesce(replace(country, ' ', ''), '') = '' AS missing_country,
           report_date IS NULL AS missing_date,
           (isnan(lat_) OR isnan(long_)) IS NOT FALSE AS missing_coordinate,
           abs(nullif(lat_, 'NaN')) > 90 OR abs(nullif(long_, 'NaN')) > 180 AS coordinate_range,
           list_count([confirmed, deaths, recovered, active]) < 4 AS missing_count,
           least(confirmed, deaths, recovered, active) < 0 AS negative_count,
           deaths::BIGINT + recovered > confirmed AS outcomes_exceed_cases,
           active <> confirmed::BIGINT - deaths - recovered AS active_mismatch
    FROM observations
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (uuid))))
WHERE broken
