WITH dates AS (
    SELECT 'raw_jobs' AS table_name, list(posted_date) AS days FROM raw_jobs
    UNION ALL SELECT 'raw_applications', list(apply_date) FROM raw_applications
    UNION ALL SELECT 'raw_workflow_events', list(event_timestamp::DATE) FROM raw_workflow_events
)
SELECT
    table_name, coalesce(len(days), 0) AS total_rows, coalesce(list_count(days), 0) AS parsed_dates,
    total_rows - parsed_dates AS null_dates_after_parse, list_min(days) AS min_date, list_max(days) AS max_date
FROM dates
