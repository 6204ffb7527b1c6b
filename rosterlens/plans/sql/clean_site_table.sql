WITH sites AS (FROM sites_raw),
spellings AS (SELECT column_name || '=' || spelling AS cell, preferred FROM ($spelling_variants)),
answers(word) AS (VALUES ('Yes'), ('No'), ('Dropout')),
cleaned AS (
    SELECT row_id, site_name, notes, latitude.number AS latitude, longitude.number AS longitude,
           if(isnan(participants), NULL, participants) AS participants,
           coalesce(COLUMNS('.*_(date|end)')['typed'], COLUMNS('.*_(date|end)')['iso']) AS "\0",
           coalesce((SELECT min(known) FROM offices AS o(known)
                     WHERE regexp_full_match(office, '(?i)[\s\xA0]*' || regexp_escape(known) || '[\s\xA0]*')),
                    (SELECT preferred FROM spellings WHERE cell = 'office=' || office), office) AS office,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'cohort_name=' || cohort_name),
                    cohort_name) AS cohort_name,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'coach=' || coach), coach) AS coach,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'city=' || city), city) AS city,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'state=' || state), state) AS state,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'country=' || country), country) AS country,
           coalesce((SELECT word FROM answers
                     WHERE regexp_full_match(implementation, '(?i)[\s\xA0]*' || regexp_escape(word) || '[\s\xA0]*')),
                    (SELECT preferred FROM spellings WHERE cell = 'implementation=' || implementation),
                    implementation) AS implementation,
           coalesce((SELECT word FROM answers
                     WHERE regexp_full_match(completed, '(?i)[\s\xA0]*' || regexp_escape(word) || '[\s\xA0]*')),
                    (SELECT preferred FROM spellings WHERE cell = 'completed=' || completed),
                    completed) AS completed,
           coalesce((SELECT preferred FROM spellings WHERE cell = 'likelihood=' || likelihood),
                    likelihood) AS likelihood
    FROM ($raw_cells)
)
SELECT min(row_id) AS row_id, office, cohort_name, coach, city, state, country, latitude, longitude, start_date,
       planned_end, actual_end, implementation, participants, recognition_date, completed, likelihood,
       last_contact_date, anticipated_recognition_date, site_name, notes
FROM cleaned GROUP BY ALL
