WITH steps AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY uuid ORDER BY change_id NULLS FIRST) AS valid_to
    FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM distinct_changes)
)
SELECT uuid, (row_number() OVER (PARTITION BY uuid ORDER BY change_id NULLS FIRST))::INT AS version_no,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       country, report_date, confirmed, deaths, recovered, active
FROM steps
WHERE change_kind IS DISTINCT FROM 'delete'
