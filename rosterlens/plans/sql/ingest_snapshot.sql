SELECT * REPLACE ($without_nan),
       planned_end::DATE AS planned_end_day
FROM snapshot_sites
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshots)
