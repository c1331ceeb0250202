SELECT time_bucket(INTERVAL 6 HOUR, changed_at) AS window_start, who_region, count(*) AS changes,
       count(*) FILTER (change_kind = 'delete') AS deletes, count(*) FILTER (delay > 3) AS late,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, changed_at::DATE - report_date::DATE AS delay FROM distinct_changes)
GROUP BY ALL
