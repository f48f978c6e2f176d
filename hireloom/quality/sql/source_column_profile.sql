WITH records AS (
    SELECT 'src_jobs' AS table_name, to_json(r) AS record FROM src_jobs r
    UNION ALL SELECT 'src_candidates', to_json(r) FROM src_candidates r
    UNION ALL SELECT 'src_education', to_json(r) FROM src_education r
    UNION ALL SELECT 'src_applications', to_json(r) FROM src_applications r
    UNION ALL SELECT 'src_workflow_events', to_json(r) FROM src_workflow_events r
), fields AS (
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('src_jobs', ['job_id', 'title', 'department', 'posted_date', 'status']),
        ('src_candidates', ['candidate_id', 'first_name', 'last_name', 'email', 'phone', 'skills']),
        ('src_education', ['candidate_id', 'degree', 'institution', 'year_text']),
        ('src_applications', ['application_id', 'job_id', 'candidate_id', 'apply_date']),
        ('src_workflow_events', ['application_id', 'old_status', 'new_status', 'event_timestamp'])
    ) AS declared (table_name, names)
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS v FROM fields LEFT JOIN records USING (table_name)
)
SELECT
    table_name, column_name, count(record) AS row_count, count(record) - count(v) AS null_count,
    count(*) FILTER (v SIMILAR TO ' *') AS blank_count,
    count(*) FILTER (v NOT SIMILAR TO ' *' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
    count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
FROM cells
GROUP BY ALL
