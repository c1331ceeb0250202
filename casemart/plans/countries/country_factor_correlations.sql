WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY factor ORDER BY x) + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY factor ORDER BY y) + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS y_rank
    FROM (SELECT confirmed AS y, COLUMNS('^(population|area|density|growth_rate)$')::DOUBLE FROM fact_totals)
    UNPIVOT (x FOR factor IN (population, area, density, growth_rate))
    WHERE isfinite(x)
)
SELECT factor, count(x) AS country_count, nullif(corr(x, y), 'NaN') AS pearson_r,
       nullif(corr(x_rank, y_rank), 'NaN') AS spearman_r
FROM unnest(['population', 'area', 'density', 'growth_rate']) factors(factor)
LEFT JOIN ranked USING (factor)
GROUP BY factor
