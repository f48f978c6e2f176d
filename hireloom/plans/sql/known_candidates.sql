SELECT candidate_id FROM raw_candidates UNION SELECT candidate_id FROM src_candidates WHERE candidate_id IS NOT NULL
