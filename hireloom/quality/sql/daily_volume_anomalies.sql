WITH dated AS (
    SELECT 'raw_applications' AS table_name, apply_date AS activity_date, 1 AS one FROM raw_applications
    UNION ALL SELECT 'raw_workflow_events', event_timestamp::DATE, 1 FROM raw_workflow_events
), days AS (
    SELECT table_name, unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM dated GROUP BY table_name
), counts AS (
    SELECT table_name, activity_date, count(one) AS row_count
    FROM days LEFT JOIN dated USING (table_name, activity_date) GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT if(count(*) = 4, avg(past.row_count), NULL) FROM counts past
        WHERE past.table_name = today.table_name AND today.activity_date - past.activity_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM counts today
)
SELECT *, CASE
    WHEN baseline IS NULL THEN 'no_baseline'
    WHEN row_count > 2 * baseline THEN 'spike'
    WHEN row_count < baseline / 2 THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM compared
