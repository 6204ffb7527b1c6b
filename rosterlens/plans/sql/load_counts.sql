WITH active AS ($active_sites)
SELECT count(*) AS loaded_rows,
       (SELECT count(*) FROM active) AS active_rows,
       (SELECT count(*) FROM active WHERE active.implementation = 'Yes') AS implementation_rows,
       (SELECT count(*) FROM active WHERE active.implementation = 'No') AS training_rows,
       coalesce(min(start_date)::DATE::VARCHAR, '2025-07-01') AS earliest_start
FROM sites
