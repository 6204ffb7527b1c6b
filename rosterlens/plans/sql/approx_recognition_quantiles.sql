WITH waits AS (
    SELECT office, list(recognition_date::DATE - start_date::DATE ORDER BY recognition_date::DATE - start_date::DATE)
               AS days
    FROM sites WHERE office IS NOT NULL AND recognition_date::DATE >= start_date::DATE GROUP BY office
)
SELECT office, pct, len(days) AS site_count, days[(pct * len(days) + 99) // 100] AS wait_days
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS pct FROM waits)
