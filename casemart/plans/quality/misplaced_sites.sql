WITH sites AS (
    SELECT country, lat_, long_, min(uuid) AS site_id, count(*) AS reports, lat_ = 0 AND long_ = 0 AS is_placeholder,
           if(abs(lat_) <= 180, radians(lat_::DOUBLE), NULL) AS a,
           if(abs(long_) <= 180, radians(long_::DOUBLE), NULL) AS b,
           abs(lat_) <= 90 AND abs(long_) <= 180 AS in_range
    FROM sited
    GROUP BY country, lat_, long_
),
-- The cosines of the angles to the country's nearest other site, as given and as exchanged.
nearest AS (
    SELECT s.site_id,
           max(sin(s.a) * sin(o.a) + cos(s.a) * cos(o.a) * cos(s.b - o.b)) AS given,
           max(sin(s.b) * sin(o.a) + cos(s.b) * cos(o.a) * cos(s.a - o.b)) FILTER (abs(s.long_) <= 90) AS exchanged
    FROM sites s JOIN sites o ON o.country = s.country AND o.site_id <> s.site_id
    WHERE o.in_range AND NOT o.is_placeholder
    GROUP BY s.site_id
)
SELECT country, lat_, long_, CASE
        WHEN is_placeholder THEN 'placeholder'
        WHEN exchanged >= cos(1000 / 6371)
             AND (NOT in_range OR given < cos(greatest(5 * acos(greatest(least(exchanged, 1), -1)), 500 / 6371)))
            THEN 'swapped'
        WHEN NOT in_range THEN 'out_of_range'
    END AS fault, reports
FROM sites LEFT JOIN nearest USING (site_id)
WHERE fault IS NOT NULL
