-- The closed quarters of the programme.
SELECT range::DATE AS quarter_start, (range + INTERVAL 3 MONTH)::DATE AS next_start
FROM range(DATE '2020-07-01', DATE '2025-10-01', INTERVAL 3 MONTH)
