(office IS NOT NULL AND cohort_name IS NOT NULL AND coach IS NOT NULL)
