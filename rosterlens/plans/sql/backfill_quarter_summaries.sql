WITH reports AS (
    SELECT strftime(quarter_start, '%Y%m%d_to_') || strftime(next_start - 1, '%Y%m%d') AS report, quarter_start
    FROM ($quarters)
),
reported AS (SELECT report, sites.* FROM reports JOIN sites ON planned_end >= quarter_start)
SELECT report AS period, * EXCLUDE (report) FROM ($static_summaries)
