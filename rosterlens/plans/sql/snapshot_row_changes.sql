WITH copies AS ($copies),
cells AS (
    SELECT * EXCLUDE (row_id) REPLACE ($without_nan)
    FROM snapshot_sites SEMI JOIN copies USING (snapshot_id)
),
earlier AS (
    SELECT next_id AS snapshot_id, cells.* EXCLUDE (snapshot_id)
    FROM cells JOIN copies USING (snapshot_id) WHERE next_id IS NOT NULL
),
fates AS (
    SELECT 'kept' AS fate, * FROM (FROM cells INTERSECT ALL FROM earlier)
    UNION ALL SELECT 'added', * FROM (FROM cells EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM cells)
)
SELECT snapshot_id, office, cohort_name, count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'added') AS added_rows, count(*) FILTER (fate = 'removed') AS removed_rows
FROM fates GROUP BY ALL HAVING added_rows + removed_rows > 0
