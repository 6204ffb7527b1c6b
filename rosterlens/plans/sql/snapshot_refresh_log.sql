WITH offers AS (
    SELECT snapshot_id, count(*) AS announcements, min(announced_at) AS announced_at FROM snapshots GROUP BY ALL
)
SELECT '20250701_to_20250930' AS period, snapshot_id,
       if(snapshot_id = (SELECT max(snapshot_id) FROM snapshots), 'published', 'superseded') AS outcome,
       announcements, announced_at, count(row_id) AS loaded_rows,
       count(*) FILTER (planned_end >= DATE '2025-07-01') AS active_rows,
       0::BIGINT AS failed_attempts, NULL::VARCHAR AS error, NULL::VARCHAR AS message
FROM offers LEFT JOIN snapshot_sites USING (snapshot_id)
GROUP BY snapshot_id, announcements, announced_at
