WITH claims AS (
    SELECT line_id, uuid, first_value(line_id) OVER (PARTITION BY uuid ORDER BY file_name, line_id) AS winner
    FROM load_rows
)
SELECT line_id, file_name, line_no,
       coalesce(fault, if(uuid IS NULL, 'missing_key', 'repeated_key')) AS reason,
       if(uuid IS NOT NULL, winner, NULL) AS winner_line_id, line_text
FROM data_lines LEFT JOIN claims USING (line_id)
WHERE source_table = 'load_file_lines' AND (uuid IS NULL OR winner <> line_id)
