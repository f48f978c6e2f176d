SELECT * FROM raw_workflow_events WHERE (application_id || new_status || event_timestamp) IS NOT NULL
