WITH films AS (
    SELECT business_date, film_code,
        coalesce(sum(n_ticket_price), 0)::DECIMAL(28, 2) AS box_office,
        coalesce(sum(n_ticket_count), 0)::DECIMAL(28, 2) AS net_tickets,
        count(DISTINCT cinema_id) AS cinema_count
    FROM tickets
    WHERE business_date IS NOT NULL AND film_code IS NOT NULL
    GROUP BY ALL
)
SELECT business_date, film_code,
    row_number() OVER (PARTITION BY business_date ORDER BY box_office DESC, film_code)::INT AS film_rank,
    box_office, net_tickets, cinema_count
FROM films
QUALIFY film_rank <= 10
