SELECT record_id, cinema_id, business_date AS show_date,
    (business_date - DATE '2024-04-06')::INT AS days_ahead, show_time, hall_name, film_name
FROM screenings
WHERE days_ahead BETWEEN 0 AND 29
