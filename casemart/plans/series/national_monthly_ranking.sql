WITH monthly AS (
    SELECT country, date_trunc('month', report_day)::DATE AS month_start,
           coalesce(sum(new_confirmed), 0)::BIGINT AS new_cases
    FROM increments
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY new_cases DESC))::INT AS place FROM monthly
)
SELECT r.*, earlier.place - r.place AS places_gained
FROM ranked r
LEFT JOIN ranked earlier ON earlier.country = r.country AND earlier.month_start = r.month_start - INTERVAL 1 MONTH
