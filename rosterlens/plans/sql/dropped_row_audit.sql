WITH sheet AS (
    SELECT *, CASE WHEN planned_end.text IS NULL THEN 'no_planned_end'
                   WHEN planned_end.typed IS NULL THEN 'unread_planned_end'
                   WHEN planned_end.typed < DATE '2025-07-01' THEN 'ended_before_period'
                   WHEN office IS NULL THEN 'no_office' END AS common
    FROM ($raw_cells)
),
tracked AS (SELECT office FROM sheet WHERE common IS NULL AND implementation IN ('Yes', 'No', 'Dropout')),
fates AS (
    SELECT row_id, common, 'locations' AS section,
           CASE WHEN country IS NULL THEN 'no_country'
                WHEN latitude.number IS NULL OR longitude.number IS NULL THEN 'no_coordinates' END AS own
    FROM sheet
    UNION ALL
    SELECT row_id, common, 'timeline',
           CASE WHEN cohort_name IS NULL THEN 'no_cohort_name' WHEN coach IS NULL THEN 'no_coach' END
    FROM sheet
    UNION ALL
    SELECT row_id, common, 'summary', CASE WHEN office NOT IN (FROM tracked) THEN 'office_without_track' END
    FROM sheet
    UNION ALL
    SELECT row_id, common, 'completed',
           CASE WHEN actual_end.typed IS NULL THEN 'no_actual_end' WHEN cohort_name IS NULL THEN 'no_cohort_name'
                WHEN coach IS NULL THEN 'no_coach' END
    FROM sheet
)
SELECT section, coalesce(common, own, 'kept') AS reason, count(*) AS row_count, min(row_id) AS first_row_id
FROM fates GROUP BY ALL
