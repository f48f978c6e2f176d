-- Each delivered record's date text with its reading.
SELECT
    dataset, record_no, file_date, parsed_at, label_no,
    CASE WHEN parsed_at IS NOT NULL THEN 'parsed' WHEN NOT is_blank THEN 'unreadable' ELSE 'blank' END AS outcome
FROM (
    SELECT 'jobs' AS dataset, record_no, file_date, posted_date AS date_text FROM src_jobs
    UNION ALL SELECT 'applications', record_no, file_date, apply_date FROM src_applications
    UNION ALL SELECT 'workflow_events', record_no, file_date, event_timestamp FROM src_workflow_events
) LEFT JOIN {{date_readings}} USING (date_text)
