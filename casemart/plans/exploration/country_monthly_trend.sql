SELECT strftime(report_date, '%m') AS month, max(confirmed) AS confirmed, max(deaths) AS deaths,
       max(recovered) AS recovered
FROM observations
WHERE country = 'Velmorra' AND report_date IS NOT NULL
GROUP BY ALL
