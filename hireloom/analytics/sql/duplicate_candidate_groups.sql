WITH RECURSIVE contacts AS (
    SELECT candidate_id, lower(trim(email, ' ')) AS contact FROM raw_candidates WHERE email LIKE '%@%'
    UNION ALL
    SELECT candidate_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM raw_candidates WHERE length(digits) >= 7
), reachable (candidate_id, member) AS (
    SELECT candidate_id, candidate_id FROM raw_candidates
    UNION
    SELECT reachable.candidate_id, theirs.candidate_id
    FROM reachable JOIN contacts mine ON mine.candidate_id = member JOIN contacts theirs USING (contact)
)
SELECT candidate_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY candidate_id
