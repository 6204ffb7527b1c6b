-- The usable pair of coordinates that most sites of each place have.
SELECT city, state, country, latitude, longitude, count(*) AS donor_rows
FROM sites WHERE $is_usable AND $is_place
GROUP BY city, state, country, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY city, state, country ORDER BY donor_rows DESC, latitude, longitude) = 1
