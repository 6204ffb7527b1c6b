-- Per `report` in `reports`: the measures of each office in `listed`, and their total.
WITH lines AS (
    SELECT report, office, false AS is_total, $summary_measures FROM listed GROUP BY report, office
    UNION ALL
    SELECT report, 'Total', true, $summary_measures FROM reports LEFT JOIN listed USING (report) GROUP BY report
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY is_total, office NULLS LAST) AS display_order,
       * EXCLUDE (report),
       (recognized_sites::DOUBLE / nullif(implementation_sites, 0)) * 100 AS rate
FROM lines
