-- Dated applications with their first final status from the apply date on.
SELECT applied.*, new_status AS decision, event_timestamp::DATE AS decided_on
FROM raw_applications applied
LEFT JOIN (FROM raw_workflow_events WHERE new_status IN ('Hired', 'Rejected', 'Withdrawn')) log
    ON log.application_id = applied.application_id AND event_timestamp >= apply_date
WHERE apply_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applied.application_id ORDER BY event_timestamp, event_id) = 1
