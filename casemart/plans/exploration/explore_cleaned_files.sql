WITH peaks AS (
    SELECT country, lat_, long_, max(confirmed) AS peak
    FROM load_rows
    WHERE country IS NOT NULL AND lat_ IS NOT NULL AND long_ IS NOT NULL
    GROUP BY ALL
),
largest AS (
    SELECT country, coalesce(sum(peak), 0)::BIGINT AS amount FROM peaks GROUP BY ALL
    ORDER BY amount DESC, country LIMIT 5
),
months AS (
    SELECT strftime(report_date, '%m') AS month, max(confirmed) AS confirmed, max(deaths) AS deaths,
           max(recovered) AS recovered
    FROM load_rows
    WHERE country = 'Velmorra' AND report_date IS NOT NULL
    GROUP BY ALL
)
SELECT 'top_countries' AS series, country AS label, amount FROM largest
UNION ALL SELECT 'confirmed', month, confirmed FROM months
UNION ALL SELECT 'deaths', month, deaths FROM months
UNION ALL SELECT 'recovered', month, recovered FROM months
