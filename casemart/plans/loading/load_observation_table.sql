SELECT * EXCLUDE (file_name, line_id)
FROM load_rows
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY file_name, line_id) = 1
