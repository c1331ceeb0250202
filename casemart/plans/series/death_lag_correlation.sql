SELECT s.country, lag_days, count(later.deaths_7d) AS pairs,
       nullif(corr(s.cases_7d, later.deaths_7d), 'NaN') AS pearson_r
FROM (SELECT *, unnest(range(29))::INT AS lag_days FROM seven_day_sums) s
LEFT JOIN seven_day_sums later ON later.country = s.country AND later.report_day = s.report_day + lag_days
GROUP BY ALL
