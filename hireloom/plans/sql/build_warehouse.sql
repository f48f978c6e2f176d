SELECT 'dim_job' AS output_name, count(*) AS row_count FROM raw_jobs
UNION ALL SELECT 'dim_candidate', count(*) FROM raw_candidates
UNION ALL SELECT 'fct_workflow_events', count(*) FROM {{fct_workflow_events}}
UNION ALL SELECT 'fct_applications', count(*) FROM raw_applications
UNION ALL SELECT 'time_to_hire', count(*) FROM {{time_to_hire}}
