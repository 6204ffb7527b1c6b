WITH newest AS (SELECT max(snapshot_id) FROM snapshots),
active AS (FROM snapshot_sites WHERE snapshot_id = (FROM newest) AND planned_end >= DATE '2025-07-01')
SELECT (FROM newest) AS snapshot_id, $report_columns FROM ($static_sections) WHERE (FROM newest) IS NOT NULL
