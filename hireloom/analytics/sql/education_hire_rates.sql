WITH latest AS (
    SELECT candidate_id, institution, degree FROM raw_education WHERE degree IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY graduation_year DESC NULLS LAST, education_id DESC) = 1
)
SELECT
    institution, degree, count(DISTINCT candidate_id) AS candidates, count(application_id) AS applications,
    count(*) FILTER (is_hired) AS hires, hires / nullif(applications, 0) AS hire_rate
FROM raw_candidates LEFT JOIN latest USING (candidate_id) LEFT JOIN {{application_lifecycles}} USING (candidate_id)
GROUP BY 1, 2
