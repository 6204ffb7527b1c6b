WITH panels(choice, panel, radius, parallels, meridian, anchor, anchor_at, x_range, y_range) AS (VALUES
    (1, 'main', 1, [29.5, 45.5], -96, [38.7, -96.6], [0, 0], [-0.455, 0.455], [-0.238, 0.238]),
    (2, 'alaska', 0.35, [55, 65], -154, [58.5, -156], [-0.307, -0.201], [-0.425, -0.214], [-0.234, -0.120]),
    (3, 'hawaii', 1, [8, 18], -157, [19.9, -160], [-0.205, -0.212], [-0.214, -0.115], [-0.234, -0.166])
),
points AS ($points),
projected AS (
    SELECT first_row, panels.*,
           (sin(radians(parallels[1])) + sin(radians(parallels[2]))) / 2 AS n,
           cos(radians(parallels[1])) ** 2 + 2 * n * sin(radians(parallels[1])) AS c,
           radius * sqrt(c - 2 * n * sin(radians(latitude))) / n AS rho,
           radius * sqrt(c - 2 * n * sin(radians(anchor[1]))) / n AS anchor_rho,
           n * radians((longitude - meridian + 540) % 360 - 180) AS theta,
           n * radians(anchor[2] - meridian) AS anchor_theta,
           anchor_at[1] + rho * sin(theta) - anchor_rho * sin(anchor_theta) AS x,
           anchor_at[2] - rho * cos(theta) + anchor_rho * cos(anchor_theta) AS y
    FROM points, panels WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
placed AS (
    FROM projected WHERE x BETWEEN x_range[1] AND x_range[2] AND y BETWEEN y_range[1] AND y_range[2]
    QUALIFY row_number() OVER (PARTITION BY first_row ORDER BY choice) = 1
)
SELECT points.* EXCLUDE (first_row), panel, x, y FROM points LEFT JOIN placed USING (first_row)
