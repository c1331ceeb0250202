SELECT country, (row_number() OVER (PARTITION BY country ORDER BY peak DESC, lat_, long_))::INT AS place,
       lat_, long_, peak AS peak_confirmed, peak / sum(peak) OVER (PARTITION BY country) AS case_share
FROM site_peaks
WHERE peak > 0
QUALIFY place <= 3
