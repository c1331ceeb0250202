SELECT t.country, t.report_day, t.confirmed, (t.report_day - max(half.report_day))::INT AS doubling_days
FROM standing_totals t
LEFT JOIN standing_totals half
    ON half.country = t.country AND half.report_day < t.report_day AND 2 * half.confirmed <= t.confirmed
WHERE t.confirmed >= 100
GROUP BY t.country, t.report_day, t.confirmed
