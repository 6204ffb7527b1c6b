-- The dashboard's completed cohorts of `active`.
WITH ratings AS (
    SELECT office, cohort_name, coach, actual_end, coalesce(nullif(likelihood, ''), 'Unknown') AS rating,
           count(*) AS n, count(*) FILTER (completed = 'Yes') AS done, min(row_id) AS first_row
    FROM active WHERE actual_end IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY actual_end DESC, min(first_row)) AS display_order,
       office, cohort_name, coach, actual_end, sum(done)::BIGINT AS completed_count,
       string_agg(n || ' ' || rating, ', ' ORDER BY first_row) AS recognition_status
FROM ratings GROUP BY office, cohort_name, coach, actual_end
