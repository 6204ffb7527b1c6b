WITH cohorts AS (
    SELECT office, cohort_name, coach, count(*) FILTER (implementation = 'Yes') AS implementation_sites,
           count(recognition_date) AS recognized_sites, recognized_sites / implementation_sites AS recognition_rate
    FROM sites WHERE $is_named_cohort AND actual_end IS NOT NULL
    GROUP BY office, cohort_name, coach HAVING implementation_sites >= 5
)
SELECT office, (row_number() OVER best_first)::INTEGER AS office_rank, * EXCLUDE (office)
FROM cohorts
WINDOW best_first AS (PARTITION BY office ORDER BY recognition_rate DESC, implementation_sites DESC, cohort_name, coach)
QUALIFY office_rank <= 10
