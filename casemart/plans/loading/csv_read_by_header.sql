WITH well_formed AS (
    SELECT *, list_transform(
               regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')) AS f
    FROM file_lines
    WHERE body <> '' AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
),
cells AS (
    SELECT source_table, file_name, line.line_id, generate_subscripts(line.f, 1)::INT AS field_no,
           unnest(head.f) AS column_name, unnest(line.f) AS text_value
    FROM well_formed line JOIN well_formed head USING (source_table, file_name)
    WHERE head.line_no = 1 AND line.line_no > 1 AND len(line.f) = len(head.f)
)
SELECT source_table, file_name, line_id, field_no, column_name,
       CASE WHEN bool_and(regexp_full_match(text_value, '-?[0-9]{1,18}')) OVER field THEN 'bigint'
            WHEN bool_and(regexp_full_match(text_value, '-?[0-9]+(\.[0-9]+)?')) OVER field THEN 'double'
            ELSE 'string' END AS column_type,
       text_value, if(column_type = 'string', NULL, try_cast(text_value AS DOUBLE)) AS number_value
FROM cells
WINDOW field AS (PARTITION BY source_table, file_name, field_no)
