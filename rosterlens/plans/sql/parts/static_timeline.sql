-- The batch report's timeline of `active`.
WITH spans AS (
    SELECT office, cohort_name, coach, min(start_date) AS start_date, max(planned_end) AS planned_end
    FROM active WHERE $is_named_cohort GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY office, start_date NULLS LAST, cohort_name, coach) AS display_order, *,
       office || ': ' || cohort_name AS label,
       start_date::DATE::VARCHAR AS start_str, planned_end::DATE::VARCHAR AS end_str,
       concat_ws(chr(10), 'Office: ' || office, 'Cohort Name: ' || cohort_name, 'Coach: ' || coach,
                 'Start: ' || coalesce(start_str, 'null'), 'End: ' || end_str) AS description
FROM spans
