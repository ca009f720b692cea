WITH reported AS (
    FROM latest_shows WHERE business_date BETWEEN DATE '2024-03-23' AND DATE '2024-04-04'
),
sold AS (
    SELECT cinema_id, show_no, sum(n_ticket_count) AS tickets, sum(n_ticket_price) AS amount
    FROM tickets
    WHERE show_no IS NOT NULL AND show_day BETWEEN DATE '2024-03-23' AND DATE '2024-04-04'
    GROUP BY ALL
)
SELECT cinema_id, show_no, n_attendance AS reported_tickets, n_box_office AS reported_amount,
    coalesce(tickets, 0)::DECIMAL(28, 2) AS sold_tickets, coalesce(amount, 0)::DECIMAL(28, 2) AS sold_amount,
    CASE WHEN record_id IS NULL THEN 'no_screening'
        WHEN reported_tickets = sold_tickets AND reported_amount = sold_amount THEN 'match'
        ELSE 'differs'
    END AS status
FROM reported FULL JOIN sold USING (cinema_id, show_no)
