-- Lists every day of every cohort.
WITH spans AS (
    SELECT coach, min(start_date)::DATE AS first_day, max(planned_end)::DATE AS last_day
    FROM sites WHERE $is_named_cohort GROUP BY office, cohort_name, coach HAVING first_day <= last_day
),
loads AS (
    SELECT coach, day::DATE AS day, count(*) AS running, count(*) FILTER (day = first_day) AS starts
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM spans) GROUP BY ALL
)
SELECT coach, sum(starts)::BIGINT AS cohort_count, max(running) AS peak_cohorts,
       first(day ORDER BY running DESC, day) AS peak_day, count(*) AS busy_days
FROM loads GROUP BY coach
