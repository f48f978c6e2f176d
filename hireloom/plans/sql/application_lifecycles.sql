WITH hires AS (
    SELECT application_id, max(event_timestamp) AS hired_date FROM raw_workflow_events WHERE new_status = 'Hired' GROUP BY 1
), latest AS (
    SELECT application_id, last(new_status ORDER BY event_timestamp NULLS FIRST, event_id) AS current_status
    FROM raw_workflow_events WHERE new_status IS NOT NULL GROUP BY 1
)
SELECT
    application_id, job_id, candidate_id, apply_date, hired_date, current_status,
    hires.application_id IS NOT NULL AS is_hired,
    (hired_date::DATE < apply_date) IS TRUE AS is_hired_before_applied_anomaly
FROM raw_applications LEFT JOIN hires USING (application_id) LEFT JOIN latest USING (application_id)
