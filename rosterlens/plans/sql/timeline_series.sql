WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY office ORDER BY display_order) AS place
    FROM ($cohort_timeline_interactive)
)
SELECT office, (place + 199) // 200 AS page_no, color,
       list(start_date ORDER BY place) AS starts, list(duration_ms ORDER BY place) AS durations_ms,
       list(label ORDER BY place) AS labels, list(description ORDER BY place) AS descriptions
FROM bars LEFT JOIN offices USING (office)
GROUP BY ALL
