WITH spellings AS (
    SELECT column_name, spelling,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS folded,
           count(*) AS row_count
    FROM (UNPIVOT sites ON office, cohort_name, coach, city, state, country, implementation, completed, likelihood
          INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
