-- The dashboard's summary of the rows in `reported`, for each `report` in `reports`.
WITH listed AS (FROM reported)
SELECT * EXCLUDE (rate), coalesce(round(rate), 0)::BIGINT || '%' AS pct_recognized FROM ($summary_rows)
