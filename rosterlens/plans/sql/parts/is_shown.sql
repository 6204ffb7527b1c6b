(planned_end >= period_start
 AND (site_type = 'all' OR implementation = if(site_type = 'yes', 'Yes', 'No')))
