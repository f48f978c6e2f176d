WITH spellings (column_name, variant, row_count) AS (
    SELECT 'raw_jobs.department', department, count(*) FROM raw_jobs GROUP BY 2
    UNION ALL SELECT 'raw_jobs.status', status, count(*) FROM raw_jobs GROUP BY 2
    UNION ALL SELECT 'raw_education.degree', degree, count(*) FROM raw_education GROUP BY 2
    UNION ALL SELECT 'raw_workflow_events.new_status', new_status, count(*) FROM raw_workflow_events GROUP BY 2
), labels AS (
    SELECT *, lower(regexp_replace(variant, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS label FROM spellings
)
SELECT
    column_name, one.variant, first(other.variant ORDER BY other.row_count DESC, other.variant) AS usual_spelling,
    one.row_count
FROM labels one JOIN labels other USING (column_name, label)
WHERE label <> ''
GROUP BY ALL
HAVING one.variant <> usual_spelling
