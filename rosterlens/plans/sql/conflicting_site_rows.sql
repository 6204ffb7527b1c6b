WITH cells AS (
    UNPIVOT (
        SELECT row_id, office, cohort_name, site_name,
               [COLUMNS(* EXCLUDE (row_id, office, cohort_name, site_name))::VARCHAR]
        FROM (SELECT * REPLACE ($without_nan) FROM sites)
        WHERE office IS NOT NULL AND cohort_name IS NOT NULL AND site_name IS NOT NULL
    )
    ON COLUMNS(* EXCLUDE (row_id, office, cohort_name, site_name)) INTO NAME column_name VALUE cell
),
disputed AS (
    SELECT office, cohort_name, site_name, column_name,
           count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM cells GROUP BY ALL HAVING count(DISTINCT cell) > 1
)
SELECT * EXCLUDE (column_name), list(column_name ORDER BY column_name) AS differing_columns FROM disputed GROUP BY ALL
