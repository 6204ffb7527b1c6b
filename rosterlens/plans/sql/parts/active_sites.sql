-- The sites that are active in the default period.
SELECT * FROM sites WHERE planned_end >= DATE '2025-07-01'
