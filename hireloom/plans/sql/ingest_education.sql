WITH valid AS (SELECT * FROM {{screened_education}} WHERE reason IS NULL)
SELECT * FROM raw_education
UNION ALL
SELECT
    record_no - (SELECT min(record_no) FROM valid) + (SELECT greatest(max(education_id), 0) + 1 FROM raw_education),
    candidate_id, degree, institution, graduation_year, TIMESTAMP '2026-01-01'
FROM valid sent
QUALIFY row_number() OVER (PARTITION BY candidate_id, degree, institution, graduation_year ORDER BY record_no) > (
    SELECT count(*) FROM raw_education old
    WHERE old.candidate_id = sent.candidate_id
        AND (old.degree, old.institution, old.graduation_year)
            IS NOT DISTINCT FROM (sent.degree, sent.institution, sent.graduation_year)
)
