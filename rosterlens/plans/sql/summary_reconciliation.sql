WITH sheet AS (
    SELECT *, planned_end.typed >= DATE '2025-07-01' AS in_static, planned_end.iso >= DATE '2025-07-01' AS in_dashboard
    FROM ($raw_cells)
)
SELECT office, count(*) FILTER (in_static) AS static_sites, count(*) FILTER (in_dashboard) AS interactive_sites,
       count(*) AS full_sites,
       count(*) FILTER (in_static AND recognition_date.text <> '') AS static_recognized,
       count(recognition_date.iso) FILTER (in_dashboard) AS interactive_recognized,
       count(coalesce(recognition_date.iso, recognition_date.typed)) AS full_recognized,
       count(office) FILTER (in_static AND implementation IN ('Yes', 'No', 'Dropout')) > 0 AS in_static_summary
FROM sheet WHERE in_static OR in_dashboard GROUP BY office
