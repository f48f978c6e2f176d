SELECT
    * EXCLUDE (created_at, updated_at),
    (
        SELECT list({degree: degree, institution: institution, year: graduation_year} ORDER BY education_id)
        FROM raw_education WHERE raw_education.candidate_id = profile.candidate_id AND degree IS NOT NULL
    ) AS education,
    TIMESTAMP '2025-10-02' AS created_at,
    TIMESTAMP '2025-10-02' AS updated_at
FROM raw_candidates profile
