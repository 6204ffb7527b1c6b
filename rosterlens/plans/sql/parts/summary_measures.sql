-- The office summary's five aggregates over site rows.
count(*) FILTER (implementation = 'Yes') AS implementation_sites,
count(*) FILTER (implementation = 'No') AS training_sites,
count(*) FILTER (implementation = 'Dropout') AS dropout_sites,
coalesce(sum(participants) FILTER (NOT isnan(participants)), 0) AS total_participants,
count(recognition_date) AS recognized_sites
