-- The batch report's completed cohorts of `active`.
WITH ratings AS (
    SELECT office, cohort_name, coach, actual_end, likelihood,
           count(*) AS n, count(*) FILTER (completed = 'Yes') AS done, min(row_id) AS first_row
    FROM active WHERE $is_named_cohort AND actual_end IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY actual_end DESC, office, cohort_name, coach) AS display_order,
       office, cohort_name, coach, actual_end, sum(done)::BIGINT AS completed_count,
       coalesce(string_agg(n || ' ' || likelihood, ', ' ORDER BY n DESC, first_row), '') AS recognition_status
FROM ratings GROUP BY office, cohort_name, coach, actual_end
