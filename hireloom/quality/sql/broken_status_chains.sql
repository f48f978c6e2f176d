SELECT
    event_id, application_id, event_timestamp, old_status,
    lag(new_status) OVER history AS expected_status, lag(event_id) OVER history AS previous_event_id
FROM {{complete_events}}
WINDOW history AS (PARTITION BY application_id ORDER BY event_timestamp, event_id)
QUALIFY old_status IS DISTINCT FROM expected_status
