SELECT request_id, count(row_id) AS record_count,
       count(DISTINCT (office, cohort_name, coach)) FILTER (start_date IS NOT NULL) AS bar_count,
       count(DISTINCT (office, cohort_name, coach, actual_end)) FILTER (actual_end IS NOT NULL) AS completed_rows,
       count(DISTINCT (office, city, state, country, latitude, longitude)) FILTER (
           office <> '' AND (chosen_offices IS NULL OR list_contains(chosen_offices, office))
           AND latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
       ) AS marker_count
FROM ($valid_requests)
JOIN (SELECT DISTINCT request_id, chosen_offices FROM report_requests) USING (request_id)
LEFT JOIN sites ON $is_shown
GROUP BY request_id
