SELECT category, cinema_id, table_label, count(*) AS records,
    count(*) FILTER (business_date IS NULL) AS undated_records,
    min(business_date) AS first_day, max(business_date) AS last_day, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'C01' AS category, * FROM tickets
    UNION ALL BY NAME SELECT 'C02' AS category, * FROM goods
    UNION ALL BY NAME SELECT 'C04' AS category, * FROM recharges
    UNION ALL BY NAME SELECT 'C05' AS category, * FROM spends
    UNION ALL BY NAME SELECT 'C07' AS category, * FROM stock
    UNION ALL BY NAME SELECT 'C18' AS category, * FROM screenings
)
GROUP BY ALL
