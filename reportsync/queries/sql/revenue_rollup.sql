WITH sales AS (
    SELECT 'tickets' AS source, cinema_id, business_date, n_paid_amount AS paid FROM tickets
    UNION ALL
    SELECT 'goods', cinema_id, business_date, n_paid_amount FROM goods
    UNION ALL
    SELECT 'recharges', cinema_id, business_date, n_recharge_amount FROM recharges
),
placed AS (
    SELECT source, date_trunc('month', business_date)::DATE AS month_start,
        coalesce(region_name, 'unknown') AS region_name, cinema_id, paid
    FROM sales LEFT JOIN cinemas USING (cinema_id)
    WHERE business_date IS NOT NULL
)
SELECT source, month_start,
    CASE grouping(region_name, cinema_id) WHEN 0 THEN 'cinema' WHEN 1 THEN 'region' ELSE 'chain' END AS grain,
    region_name, cinema_id, count(*) AS row_count, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS amount
FROM placed
GROUP BY source, month_start, ROLLUP (region_name, cinema_id)
