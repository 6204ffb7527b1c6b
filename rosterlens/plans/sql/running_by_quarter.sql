WITH reported AS (
    SELECT *, start_date <= planned_end AND start_date < next_start AS running
    FROM ($quarters) JOIN sites ON planned_end >= quarter_start WHERE office IS NOT NULL
)
SELECT quarter_start, office, count(*) AS reported_sites, count(*) FILTER (running) AS running_sites,
       count(DISTINCT (cohort_name, coach)) FILTER (running AND $is_named_cohort) AS running_cohorts,
       coalesce(sum(participants) FILTER (running AND NOT isnan(participants)), 0) AS running_participants
FROM reported GROUP BY ALL
