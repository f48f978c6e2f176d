SELECT
    if(grouping(department) = 1, 'all', 'department') AS rollup_level, department, count(*) AS hires, avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days
FROM {{placed_applications}}
WHERE department IS NOT NULL AND days IS NOT NULL
GROUP BY ROLLUP (department)
