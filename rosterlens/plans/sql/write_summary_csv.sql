SELECT 0::BIGINT AS record_no,
       'Office,Implementation Track Sites,Training Only Sites,Dropout Sites,Total Participants,'
       || 'Recognized Sites,% of Implementation Track Sites Recognized' AS record
UNION ALL
SELECT display_order, $csv_record
FROM (
    SELECT display_order, [office, implementation_sites::VARCHAR, training_sites::VARCHAR, dropout_sites::VARCHAR,
                           total_participants::VARCHAR, recognized_sites::VARCHAR, pct_recognized] AS fields
    FROM ($office_summary_static)
)
