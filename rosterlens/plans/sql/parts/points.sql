-- The export points of the active sites, each with its first row.
WITH active AS ($active_sites),
counts AS (
    SELECT office, city, state, latitude, longitude, count(*) AS site_count, min(row_id) AS first_row
    FROM ($plottable) GROUP BY ALL
)
SELECT counts.*, 8 + 2 * site_count AS size, coalesce(color, 'gray') AS color,
       coalesce(city, 'null') || ', ' || coalesce(state, 'null') || ' (' || site_count || ')' AS label
FROM counts LEFT JOIN offices USING (office)
