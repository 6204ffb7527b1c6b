SELECT office, cohort_name, site_name, min(snapshot_id) OVER site AS first_snapshot, snapshot_id AS last_snapshot,
       snapshot_id = (SELECT max(snapshot_id) FROM snapshots) AS is_current,
       coach, implementation, planned_end, recognition_date, likelihood,
       min(snapshot_id) FILTER (recognition_date IS NOT NULL) OVER site AS first_recognized_snapshot
FROM ($standing_rows)
WINDOW site AS (PARTITION BY office, cohort_name, site_name)
QUALIFY snapshot_id = max(snapshot_id) OVER site
