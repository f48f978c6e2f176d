WITH found AS (
    SELECT application_id, job_id, unnest([
        if(apply_date < posted_date, 'applied_before_posted', NULL),
        if(min(event_timestamp) FILTER (new_status = 'Hired') < min(event_timestamp) FILTER (new_status = 'Applied'),
            'hired_before_applied_event', NULL),
        if(count(DISTINCT event_timestamp) FILTER (new_status = 'Hired') > 1, 'hired_twice', NULL),
        if(bool_or(new_status = 'Hired') AND NOT bool_or(new_status = 'Offer'), 'hired_without_offer', NULL),
        if(count(event_id) = 0, 'no_events', NULL)
    ]) AS anomaly
    FROM raw_applications LEFT JOIN raw_jobs USING (job_id) LEFT JOIN raw_workflow_events USING (application_id)
    GROUP BY application_id, job_id, apply_date, posted_date
)
SELECT application_id, anomaly, job_id FROM found WHERE anomaly IS NOT NULL
