SELECT office, cohort_name, coach, min(start_date) AS start_date, max(planned_end) AS planned_end,
       count(*) AS site_count, office || ': ' || cohort_name AS label
FROM ($active_sites) WHERE $is_named_cohort GROUP BY ALL
