WITH sides AS (
    SELECT cinema_id, business_date, n_paid_amount, order_no FROM goods
    UNION ALL BY NAME
    SELECT cinema_id, business_date, n_attendance FROM latest_shows
)
SELECT cinema_id, date_trunc('week', business_date)::DATE AS week_start,
    coalesce(sum(n_paid_amount), 0)::DECIMAL(28, 2) AS goods_takings,
    count(DISTINCT order_no) AS goods_orders,
    coalesce(sum(n_attendance), 0)::DECIMAL(28, 2) AS visitors,
    CASE WHEN visitors > 0 THEN goods_takings::DOUBLE / visitors::DOUBLE END AS takings_per_visitor
FROM sides
WHERE business_date <= DATE '2024-04-04'
GROUP BY cinema_id, week_start
