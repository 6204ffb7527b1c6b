-- Measures all pairs within half a degree of latitude by the haversine formula.
WITH placed AS (SELECT *, radians(latitude) AS north, radians(longitude) AS east FROM sites WHERE $is_usable),
seekers AS (
    FROM placed WHERE planned_end >= DATE '2025-07-01' AND implementation = 'Yes' AND recognition_date IS NULL
),
nearest AS (
    SELECT site.row_id, peer.row_id AS peer_row_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((peer.north - site.north) / 2) ** 2
               + cos(site.north) * cos(peer.north) * sin((peer.east - site.east) / 2) ** 2))))::BIGINT AS distance_m
    FROM seekers AS site JOIN placed AS peer ON peer.latitude BETWEEN site.latitude - 0.5 AND site.latitude + 0.5
    WHERE peer.recognition_date IS NOT NULL AND distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY site.row_id ORDER BY distance_m, peer.row_id) = 1
)
SELECT row_id, peer_row_id, distance_m FROM seekers LEFT JOIN nearest USING (row_id)
