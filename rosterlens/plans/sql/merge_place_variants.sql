WITH places AS (
    SELECT city, state, country, count(*) AS site_count,
           row_number() OVER (ORDER BY count(*) DESC, city, state, country) AS node,
           [lower(trim(city, ' ')), lower(trim(state, ' ')), lower(trim(country, ' '))] AS folded
    FROM sites WHERE $is_place GROUP BY city, state, country
),
spots AS (
    SELECT DISTINCT node, latitude, longitude FROM sites JOIN places USING (city, state, country) WHERE $is_usable
),
links(a, b) AS (
    SELECT one.node, other.node FROM spots AS one JOIN spots AS other USING (latitude, longitude)
    UNION
    SELECT one.node, other.node FROM places AS one JOIN places AS other USING (folded)
)
SELECT places.* EXCLUDE (node, folded), main.city AS main_city, main.state AS main_state,
       main.country AS main_country, count(*) OVER (PARTITION BY root) AS group_places,
       (sum(places.site_count) OVER (PARTITION BY root))::BIGINT AS group_sites
FROM places JOIN ($reachable) USING (node) JOIN places AS main ON main.node = root
