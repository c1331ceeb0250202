WITH mapped AS (
    SELECT * FROM increments WHERE abs(lat_) <= 90 AND abs(long_) <= 180
),
sundays AS (
    SELECT unnest(generate_series(min(week_start) + 6, max(week_start) + 6, INTERVAL 7 DAY))::DATE AS week_end
    FROM mapped
)
SELECT (floor(lat_::DOUBLE / 5) * 5)::INT AS cell_lat, (floor(long_::DOUBLE / 5) * 5)::INT AS cell_long, week_end,
       count(*) AS sites, sum(confirmed)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM mapped JOIN sundays ON week_end >= report_day AND week_end < coalesce(next_day, 'infinity')
GROUP BY ALL
