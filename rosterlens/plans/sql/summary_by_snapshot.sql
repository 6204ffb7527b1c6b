WITH counts AS (
    SELECT snapshot_id, office, count(*) AS site_count, $summary_measures
    FROM snapshot_sites WHERE planned_end >= DATE '2025-07-01' AND office IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT DISTINCT copies.snapshot_id, previous_id, office
    FROM ($copies) AS copies JOIN counts ON counts.snapshot_id IN (copies.snapshot_id, previous_id)
),
filled AS (
    SELECT listed.*, coalesce(COLUMNS('site_count|(implementation|dropout|recognized)_sites'), 0)
    FROM listed LEFT JOIN counts USING (snapshot_id, office)
)
SELECT now.* EXCLUDE (previous_id),
       now.site_count - coalesce(old.site_count, previous_id * 0) AS site_change,
       now.implementation_sites - coalesce(old.implementation_sites, previous_id * 0) AS implementation_change,
       now.dropout_sites - coalesce(old.dropout_sites, previous_id * 0) AS dropout_change,
       now.recognized_sites - coalesce(old.recognized_sites, previous_id * 0) AS recognized_change
FROM filled AS now LEFT JOIN counts AS old ON old.snapshot_id = previous_id AND old.office = now.office
