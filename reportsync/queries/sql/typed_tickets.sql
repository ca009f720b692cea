SELECT record_id, cinema_id, event_time AS sold_at, business_date,
    n_ticket_count AS ticket_count, n_ticket_price AS ticket_price, n_paid_amount AS paid_amount,
    nullif(concat_ws(
        ',',
        if(event_time IS NULL, 'sold_at', NULL),
        if(n_ticket_count IS NULL, 'ticket_count', NULL),
        if(n_ticket_price IS NULL, 'ticket_price', NULL),
        if(n_paid_amount IS NULL, 'paid_amount', NULL)
    ), '') AS bad_columns
FROM tickets
