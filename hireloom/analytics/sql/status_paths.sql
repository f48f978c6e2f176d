WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY application_id, new_status ORDER BY event_timestamp, event_id) AS visit_no
    FROM {{complete_events}}
), paths AS (
    SELECT string_agg(new_status, ' > ' ORDER BY event_timestamp, event_id) FILTER (visit_no = 1) AS status_path,
        date_diff('microsecond', min(event_timestamp), max(event_timestamp)) / 86400e6 AS days
    FROM visits GROUP BY application_id
)
SELECT status_path, count(*) AS applications, count(*) / sum(count(*)) OVER () AS share, avg(days) AS avg_days
FROM paths GROUP BY status_path
