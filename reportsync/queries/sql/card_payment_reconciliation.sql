WITH sales AS (
    SELECT cinema_id, order_no, min(event_time) AS sold, count(*) AS n_sales, sum(n_paid_amount) AS paid
    FROM (
        SELECT cinema_id, order_no, event_time, n_paid_amount, pay_tool_code FROM tickets
        UNION ALL
        SELECT cinema_id, order_no, event_time, n_paid_amount, pay_tool_code FROM goods
    )
    WHERE pay_tool_code = '05' AND (n_paid_amount < 0) IS NOT TRUE AND order_no IS NOT NULL
    GROUP BY ALL
),
charges AS (
    SELECT cinema_id, order_no, min(event_time) AS charged, count(*) AS n_charges, sum(n_spent_amount) AS spent
    FROM spends
    WHERE (n_spent_amount < 0) IS NOT TRUE AND order_no IS NOT NULL
    GROUP BY ALL
)
SELECT cinema_id, order_no, least(sold, charged) AS first_at,
    coalesce(n_sales, 0) AS sale_rows, coalesce(paid, 0)::DECIMAL(28, 2) AS sale_amount,
    coalesce(n_charges, 0) AS charge_rows, coalesce(spent, 0)::DECIMAL(28, 2) AS charged_amount,
    CASE WHEN n_charges IS NULL THEN 'no_charge' WHEN n_sales IS NULL THEN 'no_sale'
        WHEN sale_amount = charged_amount THEN 'match' ELSE 'differs' END AS status
FROM sales FULL JOIN charges USING (cinema_id, order_no)
