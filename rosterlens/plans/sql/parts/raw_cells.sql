-- The raw sheet with each date and coordinate cell replaced by its readings.
SELECT * EXCLUDE (cells) REPLACE (
    cells[1] AS latitude, cells[2] AS longitude, cells[3] AS start_date, cells[4] AS planned_end,
    cells[5] AS actual_end, cells[6] AS recognition_date, cells[7] AS last_contact_date,
    cells[8] AS anticipated_recognition_date
)
FROM (
    SELECT *, list_transform([latitude, longitude, start_date, planned_end, actual_end, recognition_date,
                              last_contact_date, anticipated_recognition_date], lambda cell: $readings) AS cells
    FROM sites_raw
)
