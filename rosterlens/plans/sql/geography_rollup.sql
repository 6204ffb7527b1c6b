SELECT (3 - bit_count(grouping(country, state, city)))::INTEGER AS depth, country, state, city,
       count(*) AS site_count,
       count(DISTINCT (office, cohort_name, coach)) FILTER ($is_named_cohort) AS cohort_count,
       count(*) FILTER (implementation = 'Yes') AS implementation_sites, count(recognition_date) AS recognized_sites,
       coalesce(sum(participants) FILTER (NOT isnan(participants)), 0) AS total_participants
FROM (
    SELECT * REPLACE (coalesce(city, 'Unknown City') AS city, coalesce(state, 'Unknown State') AS state)
    FROM ($active_sites)
)
GROUP BY ROLLUP (country, state, city)
