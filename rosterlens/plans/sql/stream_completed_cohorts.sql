SELECT * EXCLUDE (display_order) FROM ($completed_cohorts_static)
