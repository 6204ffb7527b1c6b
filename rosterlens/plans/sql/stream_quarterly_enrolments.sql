SELECT office, date_trunc('quarter', start_date)::DATE AS quarter_start, count(*) AS site_count,
       count(*) FILTER (implementation = 'Yes') AS implementation_sites,
       coalesce(sum(participants) FILTER (NOT isnan(participants)), 0) AS total_participants
FROM sites WHERE office IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
