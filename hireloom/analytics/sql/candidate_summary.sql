SELECT
    candidate_id, count(application_id) AS applications, count(DISTINCT job_id) AS distinct_jobs,
    count(*) FILTER (is_hired) AS hires, min(apply_date) AS first_apply_date, max(apply_date) AS last_apply_date,
    last(job_id ORDER BY apply_date NULLS FIRST, application_id) AS latest_job_id
FROM raw_candidates LEFT JOIN {{application_lifecycles}} USING (candidate_id)
GROUP BY candidate_id
