WITH events AS (
    SELECT office, 'start' AS kind, start_date AS moment FROM sites
    UNION ALL SELECT office, 'completion', actual_end FROM sites WHERE completed = 'Yes'
    UNION ALL SELECT office, 'recognition', recognition_date FROM sites
),
counts AS (
    SELECT office, date_trunc('quarter', moment)::DATE AS quarter_start, count(*) FILTER (kind = 'start') AS started,
           count(*) FILTER (kind = 'completion') AS completed, count(*) FILTER (kind = 'recognition') AS recognized
    FROM events WHERE office IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(started) OVER so_far)::BIGINT AS started_to_date,
       (sum(completed) OVER so_far)::BIGINT AS completed_to_date,
       (sum(recognized) OVER so_far)::BIGINT AS recognized_to_date
FROM counts WINDOW so_far AS (PARTITION BY office ORDER BY quarter_start)
