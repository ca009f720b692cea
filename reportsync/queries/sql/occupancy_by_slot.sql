SELECT coalesce(hall_type, 'unknown') AS hall_type, isodow(business_date)::INT AS weekday,
    hour(clock)::INT AS start_hour, count(*) AS shows,
    sum(n_attendance)::DECIMAL(28, 2) AS attendance, sum(n_seats)::DECIMAL(28, 2) AS seats,
    sum(n_attendance)::DOUBLE / sum(n_seats)::DOUBLE AS occupancy
FROM latest_shows
WHERE business_date <= DATE '2024-04-04' AND n_attendance IS NOT NULL AND n_seats > 0 AND clock IS NOT NULL
GROUP BY 1, 2, 3
