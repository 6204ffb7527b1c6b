SELECT row_id, office, cohort_name, coach, site_name,
       DATE '2025-12-31' - anticipated_recognition_date::DATE AS days_overdue,
       DATE '2025-12-31' - last_contact_date::DATE AS days_since_contact,
       row_number() OVER (PARTITION BY coach ORDER BY days_since_contact DESC NULLS FIRST, days_overdue DESC, row_id)
           AS call_order
FROM sites
WHERE anticipated_recognition_date < DATE '2025-12-31' AND recognition_date IS NULL
  AND implementation IS DISTINCT FROM 'Dropout'
