WITH misses AS (SELECT office, recognition_date::DATE - anticipated_recognition_date::DATE AS days FROM sites)
SELECT office, count(*) AS site_count, count(*) FILTER (days > 0) AS late_sites, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM misses WHERE office IS NOT NULL AND days IS NOT NULL GROUP BY office
