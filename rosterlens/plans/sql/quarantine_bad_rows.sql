SELECT row_id, office, cohort_name, list_filter([
    CASE WHEN (office <> '' AND cohort_name <> '' AND coach <> '') IS NOT TRUE THEN 'missing_key' END,
    CASE WHEN planned_end IS NULL THEN 'missing_planned_end' END,
    CASE WHEN planned_end < start_date OR actual_end < start_date THEN 'end_before_start' END,
    CASE WHEN (implementation IN ('Yes', 'No', 'Dropout')) IS NOT TRUE THEN 'unknown_track' END,
    CASE WHEN $is_usable IS NOT TRUE THEN 'bad_coordinates' END,
    CASE WHEN NOT isnan(participants) AND (participants < 0 OR participants % 1 <> 0) THEN 'bad_participants' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM sites WHERE len(reasons) > 0
