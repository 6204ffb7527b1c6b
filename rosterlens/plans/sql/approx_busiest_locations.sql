SELECT latitude, longitude, count(*) AS site_count, (sum(count(*)) OVER ())::BIGINT AS total_sites
FROM ($active_sites) WHERE NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY latitude, longitude
QUALIFY site_count * 500 >= total_sites
