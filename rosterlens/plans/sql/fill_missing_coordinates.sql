SELECT row_id, usual.latitude, usual.longitude, coalesce(donor_rows, 0) AS donor_rows
FROM (FROM sites WHERE $is_usable IS NOT TRUE)
LEFT JOIN ($usual_coordinates) AS usual USING (city, state, country)
