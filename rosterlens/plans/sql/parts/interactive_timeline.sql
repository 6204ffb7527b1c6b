-- The dashboard's timeline of `active`.
WITH spans AS (
    SELECT office, cohort_name, coach, min(start_date) AS start_date, max(planned_end) AS planned_end,
           min(row_id) AS first_row
    FROM active GROUP BY ALL HAVING count(active.start_date) > 0
)
SELECT row_number() OVER (ORDER BY icu_sort_key(office, 'en') NULLS LAST, office, start_date, first_row)
           AS display_order,
       * EXCLUDE (first_row),
       (epoch_us(planned_end) - epoch_us(start_date)) // 1000 AS duration_ms,
       coalesce(office, 'null') || ': ' || coalesce(cohort_name, 'null') AS label,
       start_date::DATE::VARCHAR AS start_str, planned_end::DATE::VARCHAR AS end_str,
       concat_ws(chr(10), coalesce(cohort_name, 'null'), 'Office: ' || coalesce(office, 'null'),
                 'Coach: ' || coalesce(coach, 'null'), 'Start: ' || start_str, 'End: ' || end_str) AS description
FROM spans
