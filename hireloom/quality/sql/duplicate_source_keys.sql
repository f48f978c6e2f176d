SELECT
    dataset, key_value, count(*) AS record_count, count(DISTINCT fields) AS version_count,
    min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM (
    SELECT 'jobs' AS dataset, job_id AS key_value, record_no, [title, department, posted_date, status] AS fields FROM src_jobs
    UNION ALL SELECT 'candidates', candidate_id, record_no, [first_name, last_name, email, phone, skills] FROM src_candidates
    UNION ALL SELECT 'applications', application_id, record_no, [job_id, candidate_id, apply_date] FROM src_applications
)
GROUP BY dataset, key_value
HAVING count(key_value) > 1
