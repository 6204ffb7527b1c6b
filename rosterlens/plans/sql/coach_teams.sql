WITH coaches AS (
    SELECT coach, count(*) AS site_count, count(recognition_date) AS recognized
    FROM sites WHERE coach <> '' GROUP BY ALL
),
posts AS (SELECT DISTINCT office, cohort_name, coach FROM sites WHERE '' NOT IN (office, cohort_name, coach)),
links(a, b) AS (
    SELECT one.coach, other.coach FROM posts AS one JOIN posts AS other USING (office, cohort_name)
    UNION
    SELECT coach, coach FROM coaches
)
SELECT coach, site_count, root AS team, count(*) OVER together AS team_coaches,
       (sum(site_count) OVER together)::BIGINT AS team_sites,
       (sum(recognized) OVER together)::BIGINT AS team_recognized
FROM coaches JOIN ($reachable) ON node = coach
WINDOW together AS (PARTITION BY root)
