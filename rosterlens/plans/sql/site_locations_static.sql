WITH active AS ($active_sites)
SELECT *, if(office IN (SELECT office FROM offices), office, 'BTO') AS layer,
       concat_ws(chr(10), 'Office: ' || office, 'City: ' || city, 'State: ' || state, 'Country: ' || country,
                 'Count: ' || site_count,
                 'Location: ' || array_to_string(list_transform([latitude, longitude], lambda degrees:
                     regexp_replace(degrees::VARCHAR::DECIMAL(38, 24)::VARCHAR, '(\.\d+?)0*\z', '\1')), ', ')
       ) AS description
FROM ($static_markers)
