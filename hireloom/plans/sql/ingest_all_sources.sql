WITH entries (dataset, kind, n) AS (
    SELECT 'jobs', 'before', count(*) FROM raw_jobs
    UNION ALL SELECT 'jobs', 'read', count(*) FROM src_jobs
    UNION ALL SELECT 'jobs', 'after', count(*) FROM {{ingest_jobs}}
    UNION ALL SELECT 'candidates', 'before', count(*) FROM raw_candidates
    UNION ALL SELECT 'candidates', 'read', count(*) FROM src_candidates
    UNION ALL SELECT 'candidates', 'after', count(*) FROM {{ingest_candidates}}
    UNION ALL SELECT 'education', 'before', count(*) FROM raw_education
    UNION ALL SELECT 'education', 'read', count(*) FROM src_education
    UNION ALL SELECT 'education', 'after', count(*) FROM {{ingest_education}}
    UNION ALL SELECT 'applications', 'before', count(*) FROM raw_applications
    UNION ALL SELECT 'applications', 'read', count(*) FROM src_applications
    UNION ALL SELECT 'applications', 'after', count(*) FROM {{ingest_applications}}
    UNION ALL SELECT 'workflow_events', 'before', count(*) FROM raw_workflow_events
    UNION ALL SELECT 'workflow_events', 'read', count(*) FROM src_workflow_events
    UNION ALL SELECT 'workflow_events', 'after', count(*) FROM {{ingest_workflow_events}}
    UNION ALL SELECT dataset, 'rejected', count(*) FROM {{validate_delivery}} GROUP BY dataset
), counts AS (
    SELECT dataset, map(list(kind), list(n)) AS n FROM entries GROUP BY dataset
)
SELECT
    'raw_' || dataset AS table_name, n['before'] AS rows_before, n['read'] AS records_read,
    coalesce(n['rejected'], 0) AS records_rejected, n['after'] - n['before'] AS rows_added,
    records_read - records_rejected - rows_added AS records_matched, n['after'] AS rows_after
FROM counts
