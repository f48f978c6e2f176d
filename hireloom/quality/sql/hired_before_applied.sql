SELECT event_id, application_id, apply_date, event_timestamp
FROM raw_workflow_events JOIN raw_applications USING (application_id)
WHERE new_status = 'Hired' AND event_timestamp::DATE < apply_date
