WITH active AS (SELECT * REPLACE (nullif(recognition_date, '') AS recognition_date) FROM ($prepare_sites))
SELECT '20250701_to_20250930' AS period, $report_columns FROM ($static_sections)
