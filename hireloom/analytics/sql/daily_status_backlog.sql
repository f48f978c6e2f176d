WITH held AS (
    SELECT new_status AS status, event_timestamp::DATE AS since,
        coalesce(lead(event_timestamp::DATE) OVER history, max(event_timestamp::DATE) OVER () + 1) AS until
    FROM {{complete_events}}
    WINDOW history AS (PARTITION BY application_id ORDER BY event_timestamp, event_id)
)
SELECT snapshot_date, status, count(*) AS applications
FROM (SELECT unnest(range(since, until, INTERVAL 1 DAY))::DATE AS snapshot_date, status FROM held)
GROUP BY 1, 2
