SELECT office, (place + 199) // 200 AS page_no, color,
       list(latitude ORDER BY place) AS latitudes, list(longitude ORDER BY place) AS longitudes,
       list(label ORDER BY place) AS labels, list(size ORDER BY place) AS sizes
FROM (SELECT *, row_number() OVER (PARTITION BY office ORDER BY first_row) AS place FROM ($points))
GROUP BY ALL
