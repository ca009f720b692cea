SELECT *
FROM (
    SELECT 'C01' AS category, record_id, cinema_id, event_time::DATE AS calendar_date FROM tickets
    UNION ALL
    SELECT 'C18', record_id, cinema_id, event_time::DATE FROM screenings
)
WHERE calendar_date IN (DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-05', DATE '2024-06-01')
