-- The batch report's four tables of `active`, as one.
SELECT 'locations' AS section, * FROM ($static_markers)
UNION ALL BY NAME SELECT 'timeline' AS section, * FROM ($static_timeline)
UNION ALL BY NAME SELECT 'summary' AS section, * FROM ($static_summary)
UNION ALL BY NAME SELECT 'completed' AS section, * FROM ($static_completed)
