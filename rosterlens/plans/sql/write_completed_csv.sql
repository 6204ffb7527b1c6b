SELECT 0::BIGINT AS record_no,
       'Office,Cohort Name,Coach,Actual End Date,Completed Program,Ready Recognition Status' AS record
UNION ALL
SELECT record_no, $csv_record
FROM (
    SELECT row_number() OVER (ORDER BY office, cohort_name, coach, actual_end) AS record_no,
           [office, cohort_name, coach,
            if(bool_and(actual_end::TIME = TIME '00:00:00') OVER (),
               strftime(actual_end, '%Y-%m-%d'), strftime(actual_end, '%Y-%m-%d %H:%M:%S')),
            completed_count::VARCHAR, recognition_status] AS fields
    FROM ($completed_cohorts_static)
)
