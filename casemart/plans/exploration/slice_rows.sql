SELECT row_number() OVER (ORDER BY uuid) - 1 AS row_index, *
FROM observations
QUALIFY row_index >= 50 AND row_index < 100
