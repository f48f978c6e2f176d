SELECT * REPLACE (
    if(trim(department, ' ') <> '', trim(department, ' '), 'Unknown') AS department,
    TIMESTAMP '2025-10-02' AS created_at,
    TIMESTAMP '2025-10-02' AS updated_at
)
FROM raw_jobs
