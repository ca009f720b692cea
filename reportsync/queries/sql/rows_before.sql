SELECT record_id, cinema_id, table_label, event_time AS sold_at
FROM goods
WHERE event_time < TIMESTAMP '2024-04-01 00:00:00'
