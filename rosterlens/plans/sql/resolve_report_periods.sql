WITH given AS (
    SELECT DISTINCT request_id, site_type, date_trunc('quarter', requested_at)::DATE AS this_quarter,
           start_arg, end_arg,
           list_transform([start_arg, end_arg], lambda argument:
               CASE WHEN regexp_full_match(argument, '\d{4}-\d{1,2}-\d{1,2}') AND argument NOT LIKE '0000%'
                    THEN try_cast(argument AS DATE) END) AS days
    FROM report_requests
),
defaulted AS (
    SELECT request_id, site_type,
           if(start_arg IS NULL, (this_quarter - INTERVAL 3 MONTH)::DATE, days[1]) AS period_start,
           if(end_arg IS NULL, this_quarter - 1, days[2]) AS period_end
    FROM given
),
resolved AS (
    SELECT request_id, period_start, period_end,
           strftime(period_start, '%Y%m%d') || '_to_' || strftime(period_end, '%Y%m%d') AS period,
           strftime(period_start, '%B %d, %Y') AS static_start, strftime(period_end, '%B %d, %Y') AS static_end,
           strftime(period_start, '%B %-d, %Y') AS interactive_start,
           strftime(period_end, '%B %-d, %Y') AS interactive_end,
           if(site_type IN ('yes', 'no'), site_type, 'all') AS site_type
    FROM defaulted WHERE period_start IS NOT NULL AND period_end IS NOT NULL
)
SELECT request_id, period IS NOT NULL AS is_valid, resolved.* EXCLUDE (request_id)
FROM given LEFT JOIN resolved USING (request_id)
