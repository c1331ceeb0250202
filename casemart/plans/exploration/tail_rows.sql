SELECT (row_number() OVER (ORDER BY uuid))::INT AS row_no, *
FROM (SELECT * FROM observations WHERE country = 'Ostrevane' ORDER BY uuid DESC LIMIT 5)
