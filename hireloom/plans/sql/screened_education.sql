SELECT
    *, CASE WHEN year_text SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(year_text AS INT) END AS graduation_year,
    CASE
        WHEN candidate_id IS NULL THEN 'missing_key'
        WHEN candidate_id NOT IN {{known_candidates}} THEN 'unknown_candidate'
        WHEN year_text IS NOT NULL AND graduation_year IS NULL THEN 'bad_year'
    END AS reason
FROM src_education
