WITH sets AS (
    SELECT * EXCLUDE (row_id) REPLACE ($without_nan),
           min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies
    FROM sites GROUP BY ALL
)
SELECT first_row_id, last_row_id, copies, office, cohort_name, site_name,
       (planned_end >= DATE '2025-07-01') IS TRUE AS is_active,
       (copies - 1) * coalesce(participants, 0) AS extra_participants
FROM sets WHERE copies > 1
