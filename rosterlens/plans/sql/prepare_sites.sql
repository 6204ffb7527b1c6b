SELECT row_id, office, cohort_name, coach,
       coalesce(city, 'Unknown City') AS city, coalesce(state, 'Unknown State') AS state, country,
       latitude.number AS latitude, longitude.number AS longitude,
       start_date.typed AS start_date, planned_end.typed AS planned_end, actual_end.typed AS actual_end,
       implementation, if(isnan(participants), NULL, participants) AS participants,
       recognition_date.text AS recognition_date, completed, likelihood
FROM ($raw_cells) AS sheet
WHERE sheet.planned_end.typed >= DATE '2025-07-01'
