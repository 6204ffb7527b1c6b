-- The batch report's summary of the rows in `reported`, for each `report` in `reports`.
WITH listed AS (
    SELECT * FROM reported
    WHERE office IS NOT NULL
    QUALIFY bool_or(implementation IN ('Yes', 'No', 'Dropout')) OVER (PARTITION BY report, office)
)
SELECT * EXCLUDE (rate) REPLACE (trunc(total_participants)::BIGINT AS total_participants),
       coalesce(round_even(rate, 0)::BIGINT::VARCHAR, if(recognized_sites > 0, 'inf', 'nan')) || '%' AS pct_recognized
FROM ($summary_rows)
