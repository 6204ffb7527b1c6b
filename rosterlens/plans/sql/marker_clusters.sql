WITH cells AS (
    SELECT floor(latitude * 16)::BIGINT AS cell_y, floor(longitude * 16)::BIGINT AS cell_x, count(*) AS site_count,
           row_number() OVER (ORDER BY cell_y, cell_x) AS node
    FROM ($active_sites) WHERE $is_usable GROUP BY 1, 2
),
links(a, b) AS (
    SELECT one.node, other.node FROM cells AS one JOIN cells AS other
    ON other.cell_y BETWEEN one.cell_y - 1 AND one.cell_y + 1 AND other.cell_x BETWEEN one.cell_x - 1 AND one.cell_x + 1
)
SELECT cells.* EXCLUDE (node), head.cell_y AS cluster_y, head.cell_x AS cluster_x,
       count(*) OVER (PARTITION BY root) AS cluster_cells,
       (sum(cells.site_count) OVER (PARTITION BY root))::BIGINT AS cluster_sites
FROM cells JOIN ($reachable) USING (node) JOIN cells AS head ON head.node = root
