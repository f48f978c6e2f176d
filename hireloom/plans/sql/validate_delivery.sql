SELECT * FROM (
    SELECT 'jobs' AS dataset, record_no, 'missing_key' AS reason FROM src_jobs WHERE job_id IS NULL
    UNION ALL SELECT 'candidates', record_no, 'missing_key' FROM src_candidates WHERE candidate_id IS NULL
    UNION ALL SELECT 'education', record_no, reason FROM {{screened_education}}
    UNION ALL SELECT 'applications', record_no, reason FROM {{screened_applications}}
    UNION ALL SELECT 'workflow_events', record_no, reason FROM {{screened_events}}
)
WHERE reason IS NOT NULL
