WITH records AS (
    SELECT 'C01' AS category, record_id, cinema_id, business_date FROM tickets
    UNION ALL
    SELECT 'C02', record_id, cinema_id, business_date FROM goods
)
SELECT request_id, record_id, category, period, business_date
FROM requests JOIN records USING (cinema_id, category)
WHERE business_date >= period_start AND business_date < period_end
