section, display_order, office, is_total, cohort_name, coach, city, state, country, latitude, longitude,
site_count, color, start_date, planned_end, actual_end, implementation_sites, training_sites, dropout_sites,
total_participants, recognized_sites, pct_recognized, completed_count, recognition_status
