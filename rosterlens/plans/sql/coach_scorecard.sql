SELECT office, coach, count(DISTINCT cohort_name) AS cohort_count, count(*) AS site_count,
       count(*) FILTER (implementation = 'Yes') AS implementation_sites,
       count(*) FILTER (implementation = 'Dropout') AS dropout_sites,
       count(*) FILTER (completed = 'Yes') AS completed_sites, count(recognition_date) AS recognized_sites,
       recognized_sites / nullif(implementation_sites, 0) AS recognition_rate,
       rank() OVER (PARTITION BY office ORDER BY recognized_sites DESC) AS office_rank
FROM sites WHERE office IS NOT NULL AND coach IS NOT NULL GROUP BY office, coach
