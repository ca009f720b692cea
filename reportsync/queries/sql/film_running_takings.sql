SELECT record_id, film_code, event_time AS sold_at,
    coalesce(sum(n_ticket_price) OVER so_far, 0)::DECIMAL(28, 2) AS running_box_office,
    coalesce(sum(n_ticket_count) OVER so_far, 0)::DECIMAL(28, 2) AS running_tickets
FROM tickets
WHERE event_time IS NOT NULL AND film_code IS NOT NULL
WINDOW so_far AS (PARTITION BY film_code ORDER BY event_time)
