SELECT
    record_no, file_date, application_id, old_status, new_status, parsed_at AS event_timestamp,
    CASE
        WHEN application_id IS NULL THEN 'missing_key'
        WHEN application_id NOT IN (
            SELECT application_id FROM raw_applications
            UNION SELECT application_id FROM {{screened_applications}} WHERE reason IS NULL
        ) THEN 'unknown_application'
    END AS reason
FROM src_workflow_events sent LEFT JOIN {{date_readings}} ON sent.event_timestamp = date_text
