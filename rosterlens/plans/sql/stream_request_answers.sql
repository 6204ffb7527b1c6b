WITH answers AS (
    SELECT request_id, count(row_id) AS record_count, $summary_measures
    FROM ($valid_requests) LEFT JOIN sites ON $is_shown GROUP BY request_id
)
SELECT request_id, is_valid, period_start, site_type,
       record_count, implementation_sites, recognized_sites, total_participants
FROM ($resolve_report_periods) LEFT JOIN answers USING (request_id)
