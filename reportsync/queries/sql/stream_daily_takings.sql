SELECT cinema_id, business_date, count(*) AS row_count,
    coalesce(sum(n_ticket_count), 0)::DECIMAL(28, 2) AS net_tickets,
    coalesce(sum(n_paid_amount), 0)::DECIMAL(28, 2) AS takings,
    max(event_time) AS last_sold_at
FROM (SELECT DISTINCT ON (cinema_id, sold_at, ticket_no, seat, pay_seq, ticket_count, paid_amount) * FROM tickets)
WHERE event_time IS NOT NULL
GROUP BY ALL
