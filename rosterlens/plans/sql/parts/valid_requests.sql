SELECT request_id, period_start, site_type FROM ($resolve_report_periods) WHERE is_valid
