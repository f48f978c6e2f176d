WITH first_hires AS (
    SELECT candidate_id, application_id AS hired_application_id, hired_date AS hired_at
    FROM {{application_lifecycles}}
    WHERE hired_date IS NOT NULL AND NOT is_hired_before_applied_anomaly
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY hired_date, application_id) = 1
)
SELECT
    other.application_id, candidate_id, hired_application_id, hired_at,
    new_status AS status_at_hire, event_timestamp AS status_since
FROM raw_applications other
JOIN first_hires USING (candidate_id)
LEFT JOIN {{complete_events}} log ON log.application_id = other.application_id AND event_timestamp <= hired_at
WHERE other.application_id <> hired_application_id AND apply_date <= hired_at::DATE
QUALIFY row_number() OVER (PARTITION BY other.application_id ORDER BY event_timestamp DESC, event_id DESC) = 1
