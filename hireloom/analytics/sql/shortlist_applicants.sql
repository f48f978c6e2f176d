WITH placed AS {{placed_applications}}, held AS {{candidate_skills}},
weights AS (
    SELECT department, skill, count(DISTINCT candidate_id) AS weight
    FROM placed JOIN held USING (candidate_id) WHERE is_hired GROUP BY ALL
), applicants AS (
    SELECT DISTINCT job_id, placed.department, candidate_id
    FROM placed JOIN raw_jobs USING (job_id) JOIN raw_candidates USING (candidate_id)
    WHERE status ILIKE 'open'
)
SELECT
    job_id, candidate_id, coalesce(sum(weight), 0)::BIGINT AS score,
    row_number() OVER (PARTITION BY job_id ORDER BY score DESC, candidate_id)::INT AS shortlist_rank
FROM applicants LEFT JOIN held USING (candidate_id) LEFT JOIN weights USING (department, skill)
GROUP BY job_id, candidate_id
QUALIFY shortlist_rank <= 10
