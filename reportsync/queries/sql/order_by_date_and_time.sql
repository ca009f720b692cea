SELECT record_id, cinema_id, table_label, business_date AS show_date, show_time,
    row_number() OVER (
        PARTITION BY cinema_id, table_label ORDER BY business_date NULLS FIRST, show_time NULLS FIRST, record_id
    ) AS position
FROM screenings
