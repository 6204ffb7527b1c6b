-- The dashboard's markers for `active`.
WITH counts AS (
    SELECT office, city, state, country, latitude, longitude, count(*) AS site_count FROM ($plottable) GROUP BY ALL
)
SELECT counts.*, 5 + site_count AS radius, coalesce(color, 'gray') AS color,
       concat_ws(chr(10), 'Office: ' || office, 'City: ' || coalesce(city, 'null'),
                 'State: ' || coalesce(state, 'null'), 'Country: ' || coalesce(country, 'null'),
                 'Count: ' || site_count) AS description
FROM counts LEFT JOIN offices USING (office)
