SELECT record_id, cinema_id, event_time AS sold_at,
    row_number() OVER (ORDER BY event_time NULLS FIRST, record_id) AS position
FROM tickets
