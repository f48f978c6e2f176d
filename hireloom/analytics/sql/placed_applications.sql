-- Lifecycle rows with their days to hire and their job's department, which is null without a job.
SELECT
    fact.*, department,
    CASE WHEN hired_date::DATE >= apply_date THEN (hired_date::DATE - apply_date)::INT END AS days
FROM {{application_lifecycles}} fact LEFT JOIN {{dim_job}} job ON job.job_id = fact.job_id
