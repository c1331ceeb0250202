SELECT source_table, field_no::INT AS field_no, count(v) AS filled,
       count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,18}')) AS integers,
       count(*) FILTER (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) AS numbers,
       CASE WHEN filled = 0 OR filled > numbers THEN 'string' WHEN integers = filled THEN 'bigint' ELSE 'double' END
           AS inferred_type
FROM (
    SELECT source_table, unnest(f) AS v, generate_subscripts(f, 1) AS field_no
    FROM data_lines
    WHERE fault IS DISTINCT FROM 'bad_shape'
)
GROUP BY source_table, field_no
