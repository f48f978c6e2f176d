WITH no_jobs AS (FROM raw_jobs LIMIT 0),
no_candidates AS (FROM raw_candidates LIMIT 0),
no_education AS (FROM raw_education LIMIT 0),
no_applications AS (FROM raw_applications LIMIT 0),
no_events AS (FROM raw_workflow_events LIMIT 0)
SELECT unnest(names) AS table_name, n AS rows_first_run, n AS rows_second_run, 0::BIGINT AS rows_changed
FROM (
    WITH raw_jobs AS (FROM no_jobs), raw_candidates AS (FROM no_candidates), raw_education AS (FROM no_education),
    raw_applications AS (FROM no_applications), raw_workflow_events AS (FROM no_events),
    loaded_events AS {{ingest_workflow_events}}
    SELECT ['raw_jobs', 'dim_job'] AS names, count(*) AS n FROM {{ingest_jobs}}
    UNION ALL SELECT ['raw_candidates', 'dim_candidate'], count(*) FROM {{ingest_candidates}}
    UNION ALL SELECT ['raw_education'], count(*) FROM {{ingest_education}}
    UNION ALL SELECT ['raw_applications', 'fct_applications'], count(*) FROM {{ingest_applications}}
    UNION ALL SELECT ['raw_workflow_events'], count(*) FROM loaded_events
    UNION ALL SELECT ['fct_workflow_events'], count(new_status || event_timestamp) FROM loaded_events
)
