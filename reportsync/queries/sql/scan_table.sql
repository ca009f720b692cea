SELECT record_id, cinema_id, row_text, count(*) OVER (PARTITION BY cinema_id) AS table_total
FROM screenings
WHERE table_label = 'screenings 2024'
