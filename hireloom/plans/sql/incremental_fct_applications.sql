SELECT * EXCLUDE (job_id, candidate_id, apply_date) REPLACE (coalesce(last_run, 0) AS last_run)
FROM {{application_lifecycles}}
LEFT JOIN (
    SELECT application_id,
        max(CASE WHEN created_at < '2025-08-01' THEN 1 WHEN created_at < '2025-09-01' THEN 2 ELSE 3 END) AS last_run
    FROM raw_workflow_events GROUP BY 1
) USING (application_id)
