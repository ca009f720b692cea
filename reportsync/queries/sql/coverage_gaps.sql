WITH covered AS (
    SELECT 'C01' AS category, cinema_id, business_date FROM tickets
    UNION
    SELECT 'C02', cinema_id, business_date FROM goods
    UNION
    SELECT 'C18', cinema_id, business_date FROM screenings
)
SELECT category, cinema_id,
    lag(business_date) OVER (PARTITION BY category, cinema_id ORDER BY business_date) + 1 AS gap_start,
    business_date - 1 AS gap_end, (business_date - gap_start)::INT AS gap_days
FROM covered
WHERE business_date IS NOT NULL
QUALIFY gap_days > 0
