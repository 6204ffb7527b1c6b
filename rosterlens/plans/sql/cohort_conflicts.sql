WITH weighted AS (
    SELECT *, count(coach) OVER (PARTITION BY office, cohort_name, coach) AS coach_rows,
           count(actual_end) OVER (PARTITION BY office, cohort_name, actual_end) AS end_rows
    FROM ($active_sites) WHERE office IS NOT NULL AND cohort_name IS NOT NULL
)
SELECT office, cohort_name, count(*) AS site_count,
       count(DISTINCT coach) AS coach_count, count(DISTINCT actual_end) AS end_count,
       first(coach ORDER BY coach_rows DESC, coach) AS main_coach,
       first(actual_end ORDER BY end_rows DESC, actual_end) AS main_end
FROM weighted GROUP BY ALL HAVING coach_count > 1 OR end_count > 1
