WITH cohorts AS (
    SELECT office, year(max(actual_end))::INTEGER AS end_year, max(actual_end)::DATE - max(planned_end)::DATE AS days
    FROM sites WHERE $is_named_cohort GROUP BY office, cohort_name, coach
)
SELECT office, end_year, count(*) AS cohort_count, count(*) FILTER (days > 0) AS late_cohorts, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM cohorts WHERE days IS NOT NULL GROUP BY office, end_year
