WITH loaded_jobs AS {{ingest_jobs}}, loaded_applications AS {{ingest_applications}}
SELECT * FROM (
    WITH raw_jobs AS (FROM loaded_jobs), raw_applications AS (FROM loaded_applications)
    SELECT 'open_jobs' AS question, NULL::VARCHAR AS subject, open_jobs AS total FROM {{open_jobs}}
    UNION ALL SELECT 'top_departments', * FROM {{top_departments}}
    UNION ALL SELECT 'frequent_applicants', * FROM {{frequent_applicants}}
)
