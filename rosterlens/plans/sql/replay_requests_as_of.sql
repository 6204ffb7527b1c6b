WITH asked AS (
    SELECT *, (SELECT max(snapshot_id) FROM snapshots WHERE announced_at <= requested_at) AS shown_id,
           (SELECT max(snapshot_id) FROM snapshots) AS current_id
    FROM ($valid_requests) JOIN (SELECT DISTINCT request_id, requested_at FROM report_requests) USING (request_id)
)
SELECT request_id, shown_id AS snapshot_id,
       if(shown_id IS NULL, NULL, count(*) FILTER (copy.snapshot_id = shown_id)) AS shown_sites,
       if(shown_id IS NULL, NULL, count(recognition_date) FILTER (copy.snapshot_id = shown_id)) AS shown_recognized,
       if(current_id IS NULL, NULL, count(*) FILTER (copy.snapshot_id = current_id)) AS current_sites,
       if(current_id IS NULL, NULL, count(recognition_date) FILTER (copy.snapshot_id = current_id))
           AS current_recognized
FROM asked LEFT JOIN snapshot_sites AS copy ON $is_shown
GROUP BY request_id, shown_id, current_id
