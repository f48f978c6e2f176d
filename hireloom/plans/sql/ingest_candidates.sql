WITH versions AS (
    SELECT * FROM raw_candidates
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(skills, 'null') AS skills), TIMESTAMP '2026-01-01' AS created_at, created_at AS updated_at
    FROM src_candidates WHERE candidate_id IS NOT NULL
)
SELECT
    candidate_id, first(first_name) OVER arrival AS first_name, first(last_name) OVER arrival AS last_name,
    email, phone, skills, first(created_at) OVER arrival AS created_at, updated_at
FROM versions
WINDOW arrival AS (PARTITION BY candidate_id ORDER BY record_no NULLS FIRST)
QUALIFY lead(record_no) OVER arrival IS NULL
