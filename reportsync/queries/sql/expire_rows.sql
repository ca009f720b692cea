SELECT record_id, cinema_id, business_date, row_text
FROM tickets
WHERE event_time IS NULL OR event_time >= TIMESTAMP '2024-03-23 06:00:00'
