WITH spans AS (
    SELECT snapshot_id, age, next_id, office, cohort_name, coach,
           min(start_date) AS start_date, max(planned_end) AS planned_end
    FROM snapshot_sites JOIN ($copies) USING (snapshot_id)
    WHERE $is_named_cohort GROUP BY ALL
),
islands AS (
    SELECT *, age - row_number() OVER (PARTITION BY office, cohort_name, coach, start_date, planned_end ORDER BY age)
               AS island
    FROM spans
),
runs AS (
    SELECT office, cohort_name, coach, start_date, planned_end, island,
           min(snapshot_id) AS from_snapshot, first(next_id ORDER BY age) AS to_snapshot
    FROM islands GROUP BY ALL
)
SELECT office, cohort_name, coach, row_number() OVER cohort AS version_no, from_snapshot, to_snapshot,
       start_date, planned_end, planned_end::DATE - lag(planned_end::DATE) OVER cohort AS slip_days
FROM runs
WINDOW cohort AS (PARTITION BY office, cohort_name, coach ORDER BY from_snapshot)
