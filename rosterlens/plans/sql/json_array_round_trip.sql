SELECT row_number() OVER (ORDER BY row_id) AS record_no, * EXCLUDE (row_id) REPLACE (
    latitude.number AS latitude, longitude.number AS longitude, start_date.iso AS start_date,
    planned_end.iso AS planned_end, actual_end.iso AS actual_end, recognition_date.iso AS recognition_date,
    last_contact_date.iso AS last_contact_date, anticipated_recognition_date.iso AS anticipated_recognition_date,
    if(isfinite(participants), participants, NULL) AS participants
)
FROM ($raw_cells)
