WITH costed AS (
    SELECT cinema_id, event_time, goods_code, n_paid_amount,
        n_quantity::DECIMAL(19, 2) * (
            SELECT n_average_cost FROM stock
            WHERE stock.cinema_id = goods.cinema_id AND stock.goods_code = goods.goods_code
                AND stock.event_time <= goods.event_time AND n_average_cost IS NOT NULL
            ORDER BY stock.event_time DESC, stock.record_id DESC LIMIT 1
        ) AS sale_cost
    FROM goods
    WHERE event_time IS NOT NULL AND goods_code IS NOT NULL
)
SELECT cinema_id, date_trunc('month', event_time)::DATE AS month_start, goods_code,
    count(*) AS sale_rows, coalesce(sum(n_paid_amount), 0)::DECIMAL(28, 2) AS takings,
    count(sale_margin) AS costed_rows,
    coalesce(sum(sale_cost) FILTER (sale_margin IS NOT NULL), 0)::DECIMAL(38, 4) AS cost,
    coalesce(sum(sale_margin), 0)::DECIMAL(38, 4) AS margin
FROM (SELECT *, n_paid_amount - sale_cost AS sale_margin FROM costed)
GROUP BY 1, 2, 3
