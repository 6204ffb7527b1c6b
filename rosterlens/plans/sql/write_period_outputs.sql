WITH copies AS ($copies),
aged AS (FROM snapshot_sites JOIN copies USING (snapshot_id))
SELECT '20250401_to_20250630' AS period, (SELECT snapshot_id FROM copies WHERE age = 2) AS snapshot_id,
       * EXCLUDE (display_order)
FROM (WITH active AS (FROM aged WHERE age = 2 AND planned_end >= DATE '2025-04-01') FROM ($static_completed))
UNION ALL
SELECT '20250701_to_20250930', (SELECT snapshot_id FROM copies WHERE age = 1), * EXCLUDE (display_order)
FROM (WITH active AS (FROM aged WHERE age = 1 AND planned_end >= DATE '2025-07-01') FROM ($static_completed))
