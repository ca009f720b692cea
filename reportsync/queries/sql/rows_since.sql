SELECT record_id, cinema_id, table_label, event_time AS sold_at
FROM tickets
WHERE event_time >= TIMESTAMP '2024-04-06 06:00:00'
