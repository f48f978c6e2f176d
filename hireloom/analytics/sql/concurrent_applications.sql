WITH spans AS {{first_decisions}},
openings AS (
    SELECT candidate_id, day, count(*) AS open
    FROM (SELECT DISTINCT candidate_id, apply_date AS day FROM spans) JOIN spans USING (candidate_id)
    WHERE day BETWEEN apply_date AND coalesce(decided_on, day)
    GROUP BY ALL
)
SELECT candidate_id, max(open) AS peak_open, first(day ORDER BY open DESC, day) AS peak_date
FROM openings GROUP BY candidate_id HAVING peak_open >= 2
