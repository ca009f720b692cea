WITH top_ups AS (
    SELECT record_id, card_no, event_time, n_recharge_amount, n_balance_after,
        lag(record_id) OVER card AS previous_record_id,
        lag(event_time) OVER card AS previous_time,
        lag(n_balance_after) OVER card AS previous_balance
    FROM recharges
    WHERE event_time IS NOT NULL AND card_no IS NOT NULL AND n_recharge_amount + n_balance_after IS NOT NULL
    WINDOW card AS (PARTITION BY card_no ORDER BY event_time, record_id)
),
intervals AS (
    SELECT top_ups.*, coalesce(sum(n_spent_amount), 0)::DECIMAL(28, 2) AS spent_between
    FROM top_ups
    LEFT JOIN spends ON spends.card_no = top_ups.card_no
        AND spends.event_time >= previous_time AND spends.event_time < top_ups.event_time
    WHERE previous_record_id IS NOT NULL
    GROUP BY ALL
)
SELECT record_id, card_no, previous_record_id, spent_between,
    (previous_balance - spent_between + n_recharge_amount)::DECIMAL(28, 2) AS expected_balance,
    (n_balance_after - expected_balance)::DECIMAL(28, 2) AS difference
FROM intervals
