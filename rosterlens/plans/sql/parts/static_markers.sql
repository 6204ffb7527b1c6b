-- The batch report's markers for `active`, without layer and description.
WITH counts AS (
    SELECT office, coalesce(city, 'Unknown City') AS city, coalesce(state, 'Unknown State') AS state, country,
           latitude, longitude, count(*) AS site_count
    FROM active
    WHERE office IS NOT NULL AND country IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    GROUP BY ALL
)
SELECT counts.*, 5 + site_count AS radius, coalesce(color, 'gray') AS color
FROM counts LEFT JOIN offices USING (office)
