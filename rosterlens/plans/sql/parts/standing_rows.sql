-- The topmost row of each fully named site in each complete copy.
SELECT * FROM snapshot_sites SEMI JOIN snapshots USING (snapshot_id)
WHERE office IS NOT NULL AND cohort_name IS NOT NULL AND site_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, office, cohort_name, site_name ORDER BY row_id) = 1
