-- The dashboard's four tables of `active` and its record count, as one.
SELECT 'locations' AS section, * FROM ($interactive_markers)
UNION ALL BY NAME SELECT 'timeline' AS section, * FROM ($interactive_timeline)
UNION ALL BY NAME SELECT 'summary' AS section, * FROM ($interactive_summary)
UNION ALL BY NAME SELECT 'completed' AS section, * FROM ($interactive_completed)
UNION ALL BY NAME SELECT 'count' AS section, count(*) AS site_count FROM active
