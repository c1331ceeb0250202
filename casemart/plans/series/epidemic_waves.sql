WITH high AS (
    SELECT country, week_start, sum(new_confirmed)::BIGINT AS weekly
    FROM increments
    GROUP BY country, week_start
    QUALIFY weekly > 0 AND 4 * weekly >= max(weekly) OVER (PARTITION BY country)
),
runs AS (
    SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY country ORDER BY week_start))::INT AS run FROM high
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY run))::INT AS wave_no,
       min(week_start) AS first_week, max(week_start) AS last_week, sum(weekly)::BIGINT AS cases,
       first(week_start ORDER BY weekly DESC, week_start) AS peak_week, max(weekly) AS peak_cases
FROM runs
GROUP BY country, run
