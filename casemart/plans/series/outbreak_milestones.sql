WITH reached AS (
    SELECT country, threshold, min(report_day) AS reached_on, arg_min(confirmed, report_day) AS confirmed
    FROM standing_totals
    JOIN (SELECT pow(10, exponent)::BIGINT AS threshold FROM range(19) powers(exponent)) ON confirmed >= threshold
    GROUP BY country, threshold
)
SELECT *, (reached_on - lag(reached_on) OVER (PARTITION BY country ORDER BY threshold))::INT AS days_from_previous
FROM reached
