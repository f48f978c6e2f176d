SELECT
    old_status, new_status, count(*) AS event_count, count(DISTINCT application_id) AS application_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_status) AS share
FROM raw_workflow_events
GROUP BY 1, 2
