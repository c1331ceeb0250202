SELECT count(population) AS country_count, nullif(corr(population, confirmed), 'NaN') AS pearson_r
FROM fact_totals
