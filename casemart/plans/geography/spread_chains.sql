WITH RECURSIVE parents AS MATERIALIZED (
    SELECT site_id, first(other_id ORDER BY distance_km, other_id) AS parent_id
    FROM site_distances
    JOIN globe_sites USING (site_id)
    JOIN (SELECT site_id AS other_id, first_day AS other_day FROM globe_sites) USING (other_id)
    WHERE distance_km <= 50 AND other_day < first_day
    GROUP BY site_id
),
chains AS (
    SELECT site_id, NULL::BIGINT AS parent_id, site_id AS origin_id, 0 AS hops, first_day AS origin_day
    FROM globe_sites ANTI JOIN parents USING (site_id)
    WHERE first_day IS NOT NULL
    UNION ALL
    SELECT p.site_id, p.parent_id, origin_id, hops + 1, origin_day
    FROM chains c JOIN parents p ON p.parent_id = c.site_id
)
SELECT site_id, first_day, parent_id, origin_id, hops, (first_day - origin_day)::INT AS days_from_origin
FROM chains JOIN globe_sites USING (site_id)
