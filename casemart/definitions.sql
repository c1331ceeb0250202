-- Terms that the SQL statements of the queries share.
WITH
-- Sites.
sited AS (
    SELECT *, report_date::DATE AS report_day
    FROM observations
    WHERE country IS NOT NULL AND NOT isnan(lat_) AND NOT isnan(long_)
),
site_peaks AS (
    SELECT country, lat_, long_, min(uuid) AS site_id, max(confirmed) AS peak,
           min(report_day) FILTER (confirmed > 0) AS first_day
    FROM sited
    GROUP BY ALL
),
reported_totals AS (
    SELECT country, count(*) AS sites, coalesce(sum(peak), 0)::BIGINT AS confirmed
    FROM site_peaks
    GROUP BY ALL
),
globe_sites AS (
    SELECT * FROM site_peaks WHERE abs(lat_) <= 90 AND abs(long_) <= 180
),
site_distances AS (
    SELECT a.site_id, b.site_id AS other_id,
           round(2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.lat_::DOUBLE - a.lat_::DOUBLE) / 2), 2)
               + cos(radians(a.lat_::DOUBLE)) * cos(radians(b.lat_::DOUBLE))
                 * pow(sin(radians(b.long_::DOUBLE - a.long_::DOUBLE) / 2), 2)))), 9) AS distance_km
    FROM globe_sites a JOIN globe_sites b ON a.site_id <> b.site_id
),
-- Time series.
readings AS (
    SELECT *, date_trunc('week', report_day)::DATE AS week_start
    FROM sited
    WHERE report_day IS NOT NULL AND confirmed IS NOT NULL
    QUALIFY uuid = max(uuid) OVER (PARTITION BY country, lat_, long_, report_day)
),
increments AS (
    SELECT *,
           (report_day - lag(report_day) OVER site)::INT AS days_since,
           lead(report_day) OVER site AS next_day,
           confirmed::BIGINT - lag(confirmed) OVER site AS new_confirmed,
           deaths::BIGINT - lag(deaths) OVER site AS new_deaths,
           recovered::BIGINT - lag(recovered) OVER site AS new_recovered
    FROM readings
    WINDOW site AS (PARTITION BY country, lat_, long_ ORDER BY report_day)
),
reading_days AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM readings
),
standing_totals AS (
    SELECT country, calendar_day AS report_day, sum(confirmed)::BIGINT AS confirmed,
           coalesce(sum(deaths), 0)::BIGINT AS deaths, count(*) AS sites,
           count(*) FILTER (i.report_day = calendar_day) AS fresh_sites
    FROM increments i
    JOIN reading_days ON calendar_day >= i.report_day AND calendar_day < coalesce(next_day, 'infinity')
    GROUP BY country, calendar_day
),
seven_day_sums AS (
    SELECT span.country, calendar_day AS report_day,
           coalesce(sum(new_confirmed), 0)::BIGINT AS cases_7d, coalesce(sum(new_deaths), 0)::BIGINT AS deaths_7d
    FROM (SELECT country, min(report_day) AS first_day, max(report_day) AS last_day FROM readings GROUP BY ALL) span
    JOIN reading_days ON calendar_day BETWEEN first_day AND last_day
    LEFT JOIN increments i ON i.country = span.country AND i.report_day BETWEEN calendar_day - 6 AND calendar_day
    GROUP BY span.country, calendar_day
),
-- The change log.
distinct_changes AS (
    SELECT DISTINCT * FROM observation_changes
),
last_changes AS (
    SELECT * FROM distinct_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY uuid)
),
merged AS (
    SELECT * FROM observations WHERE uuid NOT IN (SELECT uuid FROM last_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, change_kind) FROM last_changes WHERE change_kind <> 'delete'
),
-- CSV files.
file_lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS body,
           row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_id) AS line_no
    FROM (
        -- One letter per field: string, float, timestamp, int or bigint.
        SELECT 'raw_report_lines' AS source_table, 'ssfftiiiis' AS layout, * FROM raw_report_lines
        UNION ALL SELECT 'load_file_lines', 'sfftiiiisb', * FROM load_file_lines
        UNION ALL SELECT 'country_file_lines', 'issssssssssssffff', * FROM country_file_lines
    )
),
split_lines AS (
    SELECT *, list_transform(
               regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')) AS f
    FROM file_lines
    WHERE line_no > 1 AND body <> ''
),
data_lines AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') OR len(f) <> len(layout)
            THEN 'bad_shape'
        WHEN list_contains(list_transform(f, lambda v, i: v IS NULL OR CASE layout[i]
                WHEN 'i' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL
                WHEN 'b' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                WHEN 'f' THEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(v AS FLOAT)) IS TRUE
                WHEN 't' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                              AND (year(try_cast(v AS TIMESTAMP)) > 0) IS TRUE
                ELSE true END), false)
            THEN 'bad_value'
        END AS fault
    FROM split_lines
),
cleaned_rows AS (
    SELECT f[2] AS country, f[3] AS lat_, f[4] AS long_, f[5] AS report_date, f[6] AS confirmed, f[7] AS deaths,
           f[8] AS recovered, f[9] AS active, f[10] AS who_region,
           row_number() OVER (ORDER BY file_name, line_id) AS uuid, fault
    FROM data_lines
    WHERE source_table = 'raw_report_lines' AND fault IS DISTINCT FROM 'bad_shape'
),
load_rows AS (
    SELECT file_name, line_id, f[10]::BIGINT AS uuid, f[1] AS country, f[2]::FLOAT AS lat_, f[3]::FLOAT AS long_,
           f[4]::TIMESTAMP AS report_date, f[5]::INT AS confirmed, f[6]::INT AS deaths, f[7]::INT AS recovered,
           f[8]::INT AS active, f[9] AS who_region
    FROM data_lines
    WHERE source_table = 'load_file_lines' AND fault IS NULL
),
country_edition AS (
    SELECT f[1]::INT AS pop_rank, f[2] AS cca3, f[3] AS country, f[4] AS capital, f[5] AS continent,
           f[6] AS population_2022, f[7] AS population_2020, f[8] AS population_2015, f[9] AS population_2010,
           f[10] AS population_2000, f[11] AS population_1990, f[12] AS population_1980, f[13] AS population_1970,
           f[14]::FLOAT AS area, f[15]::FLOAT AS density, f[16]::FLOAT AS growth_rate,
           f[17]::FLOAT AS world_population_percentage
    FROM data_lines
    WHERE source_table = 'country_file_lines' AND fault IS NULL AND f[3] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[3] ORDER BY file_name, line_id) = 1
),
-- Facts, from the snapshot, the merged table or the published files.
keyed_observations AS (
    SELECT *, report_date::DATE AS report_day, strftime(report_date, '%Y%m%d') AS date_id,
           year(report_date)::INT AS year, month(report_date)::INT AS month, day(report_date)::INT AS day,
           left(lower(who_region), 3) AS who_id,
           lower(left(country, 2) || try_cast(trunc(lat_) AS INT) || try_cast(trunc(long_) AS INT)) AS pop_loc_id
    FROM (
        SELECT 'snapshot' AS origin, * FROM observations
        UNION ALL SELECT 'merged', * FROM merged
        UNION ALL SELECT 'files', uuid, country, lat_::FLOAT, long_::FLOAT, report_date::TIMESTAMP, confirmed::INT,
                         deaths::INT, recovered::INT, active::INT, who_region
                  FROM cleaned_rows WHERE fault IS NULL
    )
),
keyed_reports AS (
    SELECT * FROM keyed_observations WHERE confirmed <> 0 OR deaths <> 0 OR active <> 0
),
country_figures AS (
    SELECT *, if(regexp_full_match(population_2020, '[0-9]{1,18}'), population_2020, NULL)::BIGINT AS population
    FROM countries
),
facts AS (
    SELECT k.*, continent, population_2020, population
    FROM keyed_reports k JOIN country_figures USING (country)
    WHERE origin = 'snapshot'
),
merged_facts AS (
    SELECT k.*, continent, population_2020
    FROM keyed_reports k JOIN countries USING (country)
    WHERE origin = 'merged'
),
fact_totals AS (
    SELECT *
    FROM (
        SELECT country, coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
        FROM (
            SELECT country, lat_, long_, max(confirmed) AS confirmed, max(deaths) AS deaths
            FROM facts
            WHERE NOT isnan(lat_) AND NOT isnan(long_)
            GROUP BY ALL
        )
        GROUP BY ALL
    ) JOIN country_figures USING (country)
)
