SELECT
    department, skill, count(*) AS applications, count(*) FILTER (is_hired) AS hires, hires / applications AS hire_rate,
    rank() OVER (PARTITION BY department ORDER BY count(*) DESC) AS skill_rank
FROM {{placed_applications}} JOIN {{candidate_skills}} USING (candidate_id)
WHERE department IS NOT NULL
GROUP BY 1, 2
