SELECT
    application_id, job_id, candidate_id, apply_date, title, coalesce(fact.department, 'Unknown') AS department,
    first_name, last_name,
    (SELECT count(degree) FROM raw_education WHERE raw_education.candidate_id = fact.candidate_id) AS degree_count,
    current_status, days AS days_to_hire
FROM {{placed_applications}} fact LEFT JOIN raw_jobs USING (job_id) LEFT JOIN raw_candidates USING (candidate_id)
