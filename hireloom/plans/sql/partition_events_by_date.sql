SELECT
    event_timestamp::DATE AS event_date, count(*) AS event_count, count(DISTINCT application_id) AS application_count,
    min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM raw_workflow_events
GROUP BY 1
