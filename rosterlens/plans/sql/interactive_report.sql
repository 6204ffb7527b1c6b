WITH exported AS (
    SELECT * REPLACE (latitude.number AS latitude, longitude.number AS longitude, start_date.iso AS start_date,
                      planned_end.iso AS planned_end, actual_end.iso AS actual_end,
                      recognition_date.iso AS recognition_date)
    FROM ($raw_cells)
),
active AS (FROM exported WHERE planned_end >= DATE '2025-07-01'),
earliest AS (SELECT coalesce(min(start_date)::DATE, DATE '2025-07-01')::TIMESTAMP FROM exported)
SELECT * REPLACE (if(section = 'count', (FROM earliest), start_date) AS start_date)
FROM (SELECT $report_columns FROM ($interactive_sections))
