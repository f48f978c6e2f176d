WITH marked AS (
    SELECT *, new_status IS DISTINCT FROM lag(new_status) OVER history AS is_start
    FROM {{complete_events}}
    WINDOW history AS (PARTITION BY application_id ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY application_id ORDER BY event_timestamp, event_id) AS period_no
    FROM marked
)
SELECT
    application_id, period_no, new_status AS status, min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY application_id ORDER BY period_no) AS valid_to, count(*) AS event_count
FROM numbered
GROUP BY 1, 2, 3
