SELECT d.site_id, (row_number() OVER (PARTITION BY d.site_id ORDER BY distance_km, other_id))::INT AS place,
       other_id AS neighbour_id, distance_km, peak AS neighbour_peak
FROM site_distances d JOIN globe_sites other ON other.site_id = other_id
QUALIFY place <= 3
