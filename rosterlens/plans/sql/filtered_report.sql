WITH active AS (FROM ($scan_json_records) WHERE planned_end >= DATE '2025-01-01' AND implementation = 'Yes')
SELECT $report_columns FROM ($interactive_sections)
WHERE section <> 'locations' OR office IN ('BTO', 'ITO', 'Joint')
