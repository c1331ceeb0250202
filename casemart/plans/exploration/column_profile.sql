WITH described AS (
    SELECT table_name, (ordinal_position - 1)::INT AS column_no, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
),
counted AS (
    UNPIVOT (
        SELECT 'observations' AS table_name, count(*) AS row_count,
               count(COLUMNS(*)) - count(if(typeof(COLUMNS(*)) = 'FLOAT' AND COLUMNS(*)::TEXT LIKE '%nan', 1, NULL))
        FROM observations
        UNION ALL BY NAME
        SELECT 'countries' AS table_name, count(*) AS row_count,
               count(COLUMNS(*)) - count(if(typeof(COLUMNS(*)) = 'FLOAT' AND COLUMNS(*)::TEXT LIKE '%nan', 1, NULL))
        FROM countries
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null
)
SELECT described.*, non_null, row_count FROM described JOIN counted USING (table_name, column_name)
