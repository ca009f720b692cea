WITH movements AS (
    SELECT event_time, cinema_code, card_cinema_code, true AS is_spend, n_spent_amount FROM spends
    UNION ALL BY NAME
    SELECT event_time, cinema_code, card_cinema_code, false AS is_spend, n_recharge_amount FROM recharges
)
SELECT date_trunc('month', event_time)::DATE AS month_start,
    card_cinema_code AS issuer_code, cinema_code AS serving_code,
    count(*) FILTER (is_spend) AS spend_rows, coalesce(sum(n_spent_amount), 0)::DECIMAL(28, 2) AS spent,
    count(*) FILTER (NOT is_spend) AS recharge_rows, coalesce(sum(n_recharge_amount), 0)::DECIMAL(28, 2) AS recharged,
    (spent - recharged)::DECIMAL(28, 2) AS owed_by_issuer
FROM movements
WHERE event_time IS NOT NULL AND cinema_code <> card_cinema_code
GROUP BY 1, 2, 3
