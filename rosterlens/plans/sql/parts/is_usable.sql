(latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
