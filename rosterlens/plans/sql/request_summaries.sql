WITH asked AS ($valid_requests),
reports AS (SELECT request_id AS report FROM asked),
reported AS (SELECT request_id AS report, sites.* FROM asked JOIN sites ON $is_shown)
SELECT report AS request_id, * EXCLUDE (report) FROM ($interactive_summaries)
