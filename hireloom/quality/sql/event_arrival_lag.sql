WITH lags AS (
    SELECT created_at::DATE AS load_date, event_timestamp, (load_date - event_timestamp::DATE)::INT AS days
    FROM raw_workflow_events
)
SELECT
    load_date, count(*) AS event_count, count(*) - count(event_timestamp) AS untimed_events,
    count(*) FILTER (days > 1) AS late_events,
    list(days ORDER BY days)[(count(days) + 1) // 2] AS median_lag_days,
    list(days ORDER BY days)[(count(days) * 99 + 99) // 100] AS p99_lag_days,
    max(days) AS max_lag_days, max(event_timestamp) AS newest_event
FROM lags
GROUP BY load_date
