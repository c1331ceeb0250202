SELECT country, lat_, long_, peak AS peak_confirmed, min(report_day) FILTER (confirmed = peak) AS peak_day
FROM sited JOIN site_peaks USING (country, lat_, long_)
GROUP BY ALL
