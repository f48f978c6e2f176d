SELECT
    job_id, department, count(application_id) AS applications, count(DISTINCT candidate_id) AS applicants,
    count(*) FILTER (is_hired) AS hires, min(hired_date) FILTER (NOT is_hired_before_applied_anomaly) AS first_hire,
    CASE WHEN first_hire >= posted_date THEN (first_hire::DATE - posted_date)::INT END AS days_to_fill,
    rank() OVER (PARTITION BY department ORDER BY count(application_id) DESC) AS department_rank
FROM {{dim_job}} LEFT JOIN {{application_lifecycles}} USING (job_id)
GROUP BY job_id, department, posted_date
