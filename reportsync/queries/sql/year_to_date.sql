SELECT record_id, cinema_id, event_time AS sold_at,
    if(month(business_date) < 4, 'month', 'day') AS span,
    left(business_date::VARCHAR, if(span = 'day', 10, 7)) AS period,
    if(span = 'day', 3 + day(business_date), month(business_date))::INT AS seq
FROM goods
WHERE business_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-05'
