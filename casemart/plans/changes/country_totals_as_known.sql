WITH known_days AS (
    SELECT DISTINCT changed_at::DATE AS known_on FROM observation_changes
),
states AS (
    SELECT *
    FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM distinct_changes)
    JOIN known_days ON coalesce(changed_at::DATE, '-infinity') <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, uuid ORDER BY change_id DESC NULLS LAST) = 1
),
peaks AS (
    SELECT known_on, country, lat_, long_, max(confirmed) AS peak
    FROM states
    WHERE change_kind IS DISTINCT FROM 'delete' AND country IS NOT NULL AND NOT isnan(lat_) AND NOT isnan(long_)
    GROUP BY ALL
)
SELECT known_on, country, count(*) AS sites, coalesce(sum(peak), 0)::BIGINT AS confirmed FROM peaks GROUP BY ALL
