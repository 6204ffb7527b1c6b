WITH typed AS (
    SELECT 'all' AS site_type, * FROM sites
    UNION ALL
    SELECT lower(implementation), * FROM sites WHERE implementation IN ('Yes', 'No')
),
days AS (SELECT DISTINCT site_type, office, planned_end::DATE AS from_day FROM typed)
SELECT days.site_type, days.office, from_day, count(*) AS site_count, $summary_measures
FROM days JOIN typed
  ON typed.site_type = days.site_type AND typed.office IS NOT DISTINCT FROM days.office AND planned_end >= from_day
GROUP BY ALL
