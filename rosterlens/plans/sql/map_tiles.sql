SELECT zoom::INTEGER AS zoom, least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::BIGINT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)::BIGINT AS tile_y,
       office, count(*) AS site_count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (SELECT *, unnest(range(2, 13)) AS zoom FROM ($active_sites))
WHERE office <> '' AND $is_usable AND abs(latitude) <= 85
GROUP BY 1, 2, 3, 4
