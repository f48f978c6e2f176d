WITH checked AS (
    SELECT *, CASE
        WHEN (application_id || job_id || candidate_id) IS NULL THEN 'missing_key'
        WHEN job_id NOT IN (SELECT job_id FROM raw_jobs UNION SELECT job_id FROM src_jobs WHERE job_id IS NOT NULL)
            THEN 'unknown_job'
        WHEN candidate_id NOT IN {{known_candidates}} THEN 'unknown_candidate'
    END AS fault
    FROM src_applications
)
SELECT * EXCLUDE (fault), CASE
    WHEN fault = 'missing_key' THEN fault
    WHEN application_id IN (SELECT application_id FROM raw_applications) THEN NULL
    WHEN bool_or(fault IS NULL) OVER (PARTITION BY application_id ORDER BY record_no) THEN NULL
    ELSE fault
END AS reason
FROM checked
