WITH keys (table_name, column_names, key_value) AS (
    SELECT 'raw_jobs', 'job_id', job_id FROM raw_jobs
    UNION ALL SELECT 'raw_candidates', 'candidate_id', candidate_id FROM raw_candidates
    UNION ALL SELECT 'raw_education', 'education_id', education_id::VARCHAR FROM raw_education
    UNION ALL SELECT 'raw_applications', 'application_id', application_id FROM raw_applications
    UNION ALL SELECT 'raw_workflow_events', 'event_id', event_id::VARCHAR FROM raw_workflow_events
    UNION ALL SELECT 'raw_workflow_events', 'application_id, new_status, event_timestamp',
        to_json([application_id, new_status, event_timestamp::VARCHAR])::VARCHAR
    FROM {{complete_events}}
), repeated AS (
    SELECT * FROM keys QUALIFY count(key_value) OVER (PARTITION BY table_name, column_names, key_value) > 1
)
SELECT table_name, 'unique' AS constraint_type, column_names, count(key_value) AS violating_rows
FROM (VALUES
    ('raw_jobs', 'job_id'), ('raw_candidates', 'candidate_id'), ('raw_education', 'education_id'),
    ('raw_applications', 'application_id'), ('raw_workflow_events', 'event_id'),
    ('raw_workflow_events', 'application_id, new_status, event_timestamp')
) AS declared (table_name, column_names)
LEFT JOIN repeated USING (table_name, column_names)
GROUP BY table_name, column_names
UNION ALL SELECT 'raw_jobs', 'required', 'job_id', count(*) - count(job_id) FROM raw_jobs
UNION ALL SELECT 'raw_candidates', 'required', 'candidate_id', count(*) - count(candidate_id) FROM raw_candidates
UNION ALL SELECT 'raw_education', 'required', 'education_id, candidate_id',
    count(*) - count(education_id || candidate_id) FROM raw_education
UNION ALL SELECT 'raw_applications', 'required', 'application_id, job_id, candidate_id',
    count(*) - count(application_id || job_id || candidate_id) FROM raw_applications
UNION ALL SELECT 'raw_workflow_events', 'required', 'event_id, application_id',
    count(*) - count(event_id || application_id) FROM raw_workflow_events
UNION ALL SELECT 'raw_education', 'parent', 'candidate_id', count(candidate_id)
    FROM raw_education ANTI JOIN raw_candidates USING (candidate_id)
UNION ALL SELECT 'raw_applications', 'parent', 'job_id', count(job_id)
    FROM raw_applications ANTI JOIN raw_jobs USING (job_id)
UNION ALL SELECT 'raw_applications', 'parent', 'candidate_id', count(candidate_id)
    FROM raw_applications ANTI JOIN raw_candidates USING (candidate_id)
UNION ALL SELECT 'raw_workflow_events', 'parent', 'application_id', count(application_id)
    FROM raw_workflow_events ANTI JOIN raw_applications USING (application_id)
