SELECT (row_number() OVER (ORDER BY confirmed DESC, country))::INT AS place, country, confirmed
FROM reported_totals
QUALIFY place <= 5
