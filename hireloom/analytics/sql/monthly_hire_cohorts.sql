SELECT
    department, date_trunc('month', apply_date)::DATE AS apply_month, count(*) AS applications,
    count(*) FILTER (days <= 30) AS hired_30, count(*) FILTER (days <= 60) AS hired_60,
    count(*) FILTER (days <= 90) AS hired_90, count(*) FILTER (is_hired_before_applied_anomaly) AS flagged
FROM {{placed_applications}}
WHERE department IS NOT NULL
GROUP BY 1, 2
