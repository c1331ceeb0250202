WITH weekly AS (
    SELECT country, week_start, sum(new_confirmed) AS cases FROM increments WHERE new_confirmed IS NOT NULL GROUP BY ALL
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS weeks,
       nullif(corr(a.cases, b.cases), 'NaN') AS pearson_r
FROM weekly a JOIN weekly b ON a.week_start = b.week_start AND a.country < b.country
GROUP BY ALL
HAVING weeks >= 12 AND pearson_r >= 0.8
