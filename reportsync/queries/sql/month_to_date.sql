SELECT run_date, record_id, cinema_id, event_time AS spent_at, n_spent_amount AS spent_amount
FROM spends
JOIN (VALUES (DATE '2024-03-31'), (DATE '2024-04-01'), (DATE '2024-04-06')) runs(run_date)
    ON business_date >= date_trunc('month', run_date) AND business_date < run_date
