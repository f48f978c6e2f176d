SELECT * REPLACE (
    log.event_id - (SELECT min(event_id) FROM raw_workflow_events) + 1 AS event_id,
    TIMESTAMP '2025-10-02' AS created_at
)
FROM {{complete_events}} log
QUALIFY log.event_id = min(log.event_id) OVER (PARTITION BY application_id, new_status, event_timestamp)
