-- The calendar as of the default run date.
SELECT day::DATE AS date_day
FROM generate_series(DATE '2008-01-01', DATE '2026-09-30', INTERVAL 1 DAY) AS days (day)
