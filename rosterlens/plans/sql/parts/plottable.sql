-- The rows of `active` that the dashboard draws.
SELECT * FROM active
WHERE office <> '' AND latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
