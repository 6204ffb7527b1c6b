WITH tracks AS (
    SELECT snapshot_id, previous_id, next_id, office, cohort_name, site_name,
           CASE implementation WHEN 'Yes' THEN 'Implementation Track Sites' WHEN 'No' THEN 'Training Only Sites'
                               WHEN 'Dropout' THEN 'Dropout Sites' ELSE 'Other' END AS track
    FROM ($standing_rows) JOIN ($copies) USING (snapshot_id)
),
old AS (SELECT * REPLACE (next_id AS snapshot_id) FROM tracks WHERE next_id IS NOT NULL),
now AS (FROM tracks WHERE previous_id IS NOT NULL)
SELECT snapshot_id, office, coalesce(old.track, 'Absent') AS from_track, coalesce(now.track, 'Absent') AS to_track,
       count(*) AS site_count
FROM old FULL JOIN now USING (snapshot_id, office, cohort_name, site_name)
GROUP BY ALL
