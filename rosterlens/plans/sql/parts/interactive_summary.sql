-- The dashboard's summary of `active`.
WITH reports AS (SELECT 1 AS report), reported AS (SELECT 1 AS report, * FROM active)
SELECT * EXCLUDE (report) FROM ($interactive_summaries)
