WITH stages (stage_no, stage) AS (VALUES (1, 'Applied'), (2, 'Screening'), (3, 'Interview'), (4, 'Offer'), (5, 'Hired')),
progress AS (
    SELECT application_id, department, coalesce(max(stage_no), 1) AS furthest, unnest([1, 2, 3, 4, 5]) AS stage_no
    FROM {{placed_applications}} LEFT JOIN raw_workflow_events USING (application_id) LEFT JOIN stages ON new_status = stage
    WHERE department IS NOT NULL
    GROUP BY application_id, department
), counts AS (
    SELECT department, stage_no, stage, count(*) FILTER (furthest >= stage_no) AS reached
    FROM progress JOIN stages USING (stage_no) GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached) OVER (PARTITION BY department ORDER BY stage_no), 0) AS conversion FROM counts
