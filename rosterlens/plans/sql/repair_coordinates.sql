WITH readings AS (
    SELECT row_id, usual.latitude AS usual_latitude, usual.longitude AS usual_longitude,
           unnest(range(5)) AS attempt,
           unnest(['none', 'swapped', 'longitude_sign', 'latitude_sign', 'both_signs']) AS fault,
           unnest([site.latitude, site.longitude, site.latitude, -site.latitude, -site.latitude]) AS latitude,
           unnest([site.longitude, site.latitude, -site.longitude, site.longitude, -site.longitude]) AS longitude
    FROM sites AS site JOIN ($usual_coordinates) AS usual USING (city, state, country)
    WHERE donor_rows >= 3 AND 0 NOT IN (site.latitude, site.longitude) AND NOT isnan(site.latitude + site.longitude)
),
first_near AS (
    FROM readings
    WHERE abs(latitude - usual_latitude) <= 1 AND abs(fmod(longitude - usual_longitude + 180, 360) - 180) <= 1
    QUALIFY attempt = min(attempt) OVER (PARTITION BY row_id)
)
SELECT row_id, coalesce(fault, 'unexplained') AS fault, latitude, longitude
FROM (SELECT DISTINCT row_id FROM readings) LEFT JOIN first_near USING (row_id)
WHERE attempt IS DISTINCT FROM 0
