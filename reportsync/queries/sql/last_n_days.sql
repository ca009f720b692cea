SELECT record_id, cinema_id, event_time AS sold_at, business_date,
    (DATE '2024-04-06' - business_date)::INT AS days_back
FROM tickets
WHERE days_back BETWEEN 1 AND 14
