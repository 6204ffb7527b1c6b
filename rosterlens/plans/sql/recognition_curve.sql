WITH waits AS (
    SELECT office, (recognition_date::DATE <= DATE '2025-12-31') IS TRUE AS earned,
           if(earned, recognition_date::DATE, DATE '2025-12-31') - start_date::DATE AS days
    FROM sites WHERE office IS NOT NULL AND implementation = 'Yes' AND start_date::DATE <= DATE '2025-12-31'
),
steps AS (
    SELECT office, elapsed_days, count(*) AS at_risk, count(*) FILTER (earned AND days = elapsed_days) AS recognized
    FROM (SELECT DISTINCT office, days AS elapsed_days FROM waits WHERE earned AND days >= 0)
    JOIN waits USING (office) WHERE days >= elapsed_days GROUP BY ALL
)
SELECT *, 1 - product(1 - recognized / at_risk) OVER (PARTITION BY office ORDER BY elapsed_days) AS recognized_share
FROM steps
