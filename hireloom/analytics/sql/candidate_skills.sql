-- One row per candidate and skill.
WITH documents AS (
    SELECT candidate_id, try_cast(skills AS JSON) AS skills FROM raw_candidates
), pieces AS (
    SELECT candidate_id, unnest(CASE json_type(skills)
        WHEN 'ARRAY' THEN [element ->> '$' FOR element IN json_extract(skills, '$[*]') IF json_type(element) = 'VARCHAR']
        WHEN 'VARCHAR' THEN string_split(skills ->> '$', ',')
    END) AS piece
    FROM documents
)
SELECT DISTINCT candidate_id, lower(trim(piece, ' ')) AS skill FROM pieces WHERE skill <> ''
