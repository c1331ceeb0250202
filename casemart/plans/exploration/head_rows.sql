SELECT (row_number() OVER (ORDER BY uuid))::INT AS row_no, * FROM observations QUALIFY row_no <= 5
