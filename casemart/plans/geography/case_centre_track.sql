WITH means AS (
    SELECT week_start, sum(new_confirmed)::BIGINT AS new_cases,
           sum(new_confirmed * cos(radians(lat_::DOUBLE)) * cos(radians(long_::DOUBLE))) / new_cases AS x,
           sum(new_confirmed * cos(radians(lat_::DOUBLE)) * sin(radians(long_::DOUBLE))) / new_cases AS y,
           sum(new_confirmed * sin(radians(lat_::DOUBLE))) / new_cases AS z,
           sqrt(x * x + y * y + z * z) >= 1e-9 AS has_direction
    FROM increments
    WHERE abs(lat_) <= 90 AND abs(long_) <= 180 AND new_confirmed > 0
    GROUP BY week_start
)
SELECT week_start, new_cases, if(has_direction, degrees(atan2(z, sqrt(x * x + y * y))), NULL) AS centre_lat,
       if(has_direction, coalesce(nullif(degrees(atan2(y, x)), -180), 180), NULL) AS centre_long
FROM means
