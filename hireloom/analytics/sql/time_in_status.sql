WITH stays AS (
    SELECT application_id, new_status AS status,
        date_diff('microsecond', event_timestamp, lead(event_timestamp) OVER history) / 3600e6 AS hours
    FROM {{complete_events}}
    WINDOW history AS (PARTITION BY application_id ORDER BY event_timestamp, event_id)
)
SELECT
    department, status, count(hours) AS closed_stays, count(*) - count(hours) AS open_stays, avg(hours) AS avg_hours,
    list(hours ORDER BY hours)[(count(hours) + 1) // 2] AS median_hours
FROM stays JOIN {{placed_applications}} USING (application_id)
WHERE department IS NOT NULL
GROUP BY 1, 2
