SELECT *, row_number() OVER (ORDER BY uuid) AS row_no FROM observations
