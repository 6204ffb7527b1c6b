-- The complete copies of the sheet, numbered from the newest and linked to their neighbours.
SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS age,
       lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
       lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
FROM (SELECT DISTINCT snapshot_id FROM snapshots)
