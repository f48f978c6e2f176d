WITH loaded_candidates AS {{ingest_candidates}}, loaded_education AS {{ingest_education}}
SELECT * REPLACE (
    if(candidate_id IN (SELECT candidate_id FROM raw_candidates), created_at, TIMESTAMP '2026-01-01') AS created_at,
    TIMESTAMP '2026-01-01' AS updated_at
)
FROM (WITH raw_candidates AS (FROM loaded_candidates), raw_education AS (FROM loaded_education) FROM {{dim_candidate}})
