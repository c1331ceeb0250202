WITH RECURSIVE infected AS (
    SELECT site_id, peak FROM globe_sites WHERE peak > 0
),
links AS MATERIALIZED (
    SELECT * FROM site_distances WHERE distance_km <= 25 AND other_id IN (SELECT site_id FROM infected)
),
reachable AS (
    SELECT site_id AS start_id, site_id FROM infected
    UNION
    SELECT start_id, other_id FROM reachable JOIN links USING (site_id) WHERE start_id < other_id
)
SELECT site_id, cluster_id, count(*) OVER area AS cluster_sites, (sum(peak) OVER area)::BIGINT AS cluster_confirmed
FROM infected JOIN (SELECT site_id, min(start_id) AS cluster_id FROM reachable GROUP BY ALL) USING (site_id)
WINDOW area AS (PARTITION BY cluster_id)
