SELECT office, coalesce(nullif(likelihood, ''), 'Unknown') AS likelihood, count(actual_end) AS ended_sites,
       count(actual_end) FILTER (recognition_date IS NOT NULL) AS recognized_sites,
       recognized_sites / nullif(ended_sites, 0) AS recognized_share,
       count(*) FILTER (actual_end IS NULL AND recognition_date IS NULL) AS open_sites,
       open_sites * recognized_share AS expected_recognitions
FROM sites WHERE office IS NOT NULL AND implementation = 'Yes' GROUP BY 1, 2
