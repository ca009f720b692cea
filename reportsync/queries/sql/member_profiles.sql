WITH activity AS (
    SELECT * FROM (
        SELECT member_no, cinema_id, event_time, n_paid_amount AS for_tickets FROM tickets
        UNION ALL BY NAME
        SELECT member_no, cinema_id, event_time, n_paid_amount AS for_goods FROM goods
        UNION ALL BY NAME
        SELECT member_no, cinema_id, event_time, n_recharge_amount FROM recharges
    )
    WHERE member_no IS NOT NULL AND event_time IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY member_no, cinema_id) AS at_cinema FROM activity
),
members AS (
    SELECT member_no, min(event_time) AS first_at, max(event_time) AS last_at,
        count(DISTINCT event_time::DATE) AS active_days,
        first(cinema_id ORDER BY at_cinema DESC, cinema_id) AS main_cinema_id,
        coalesce(sum(for_tickets), 0)::DECIMAL(28, 2) AS ticket_amount,
        coalesce(sum(for_goods), 0)::DECIMAL(28, 2) AS goods_amount,
        coalesce(sum(n_recharge_amount), 0)::DECIMAL(28, 2) AS recharged
    FROM counted
    GROUP BY member_no
)
SELECT *, rank() OVER (ORDER BY ticket_amount + goods_amount DESC) AS spend_rank FROM members
