SELECT
    application_id, candidate_id, job_id, row_number() OVER attempts AS attempt_no,
    first(application_id) OVER attempts AS first_application_id,
    (apply_date - lag(apply_date) OVER attempts)::INT AS days_since_previous
FROM raw_applications
WINDOW attempts AS (PARTITION BY candidate_id, job_id ORDER BY apply_date NULLS LAST, application_id)
QUALIFY attempt_no > 1
