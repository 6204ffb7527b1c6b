WITH objects AS (
    SELECT row_id, CASE WHEN json_valid(record_json) THEN record_json END AS record FROM site_records
),
members AS (
    SELECT row_id, list_transform(json_extract_string(record, [
        '/Office', '/Cohort Name', '/Coach', '/City', '/State', '/COUNTRY', '/Latitude', '/Longitude', '/Start',
        '/Planned End Date', '/Actual End Date', '/Implementation', '/Participants', '/Date of Recognition',
        '/Completed', '/Likelihood of Recognition', '/Date of last contact?', '/Anticipated Recognition Date?',
        '/Site Name', '/Notes']), lambda cell: $readings) AS m
    FROM objects WHERE json_type(record) = 'OBJECT'
)
SELECT row_id, m[1].text AS office, m[2].text AS cohort_name, m[3].text AS coach, m[4].text AS city,
       m[5].text AS state, m[6].text AS country, m[7].number AS latitude, m[8].number AS longitude,
       m[9].iso AS start_date, m[10].iso AS planned_end, m[11].iso AS actual_end, m[12].text AS implementation,
       m[13].number AS participants, m[14].iso AS recognition_date, m[15].text AS completed,
       m[16].text AS likelihood, m[17].iso AS last_contact_date, m[18].iso AS anticipated_recognition_date,
       m[19].text AS site_name, m[20].text AS notes
FROM members
