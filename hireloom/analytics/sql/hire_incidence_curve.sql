WITH durations AS (
    SELECT department, (least(decided_on, DATE '2025-10-01') - apply_date)::INT AS day_no,
        if(decided_on < '2025-10-01', decision, NULL) AS ending
    FROM {{first_decisions}} JOIN {{dim_job}} USING (job_id)
    WHERE apply_date < '2025-10-01'
), days AS (
    SELECT department, day_no, sum(count(*)) OVER (PARTITION BY department ORDER BY day_no DESC)::BIGINT AS at_risk,
        count(*) FILTER (ending = 'Hired') AS hires, count(*) FILTER (ending <> 'Hired') AS exits
    FROM durations GROUP BY 1, 2
), survival AS (
    SELECT *, product(1 - (hires + exits) / at_risk) OVER (PARTITION BY department ORDER BY day_no) AS still_open
    FROM days WHERE hires + exits > 0
), steps AS (
    SELECT *, hires / at_risk * lag(still_open, 1, 1) OVER (PARTITION BY department ORDER BY day_no) AS step FROM survival
)
SELECT * EXCLUDE (step), sum(step) OVER (PARTITION BY department ORDER BY day_no) AS hire_chance FROM steps
