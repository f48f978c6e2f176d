WITH RECURSIVE held AS {{candidate_skills}},
population AS (SELECT count(DISTINCT candidate_id) AS n FROM held),
holders (candidate_id, skill_set) AS (
    SELECT candidate_id, [skill] FROM held
    UNION ALL
    SELECT candidate_id, list_append(skill_set, skill)
    FROM holders JOIN held USING (candidate_id)
    WHERE skill > skill_set[-1]
    QUALIFY count(*) OVER (PARTITION BY skill_set, skill) >= (SELECT greatest(5, n / 200) FROM population)
)
SELECT skill_set, len(skill_set)::INT AS set_size, count(*) AS candidates, count(*) / (FROM population) AS support
FROM holders
WHERE len(skill_set) > 1
GROUP BY skill_set
