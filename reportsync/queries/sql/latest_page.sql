WITH ranked AS (
    SELECT record_id, cinema_id, table_label, sold_at,
        row_number() OVER (hosted ORDER BY sold_at DESC NULLS LAST, record_id) - 1 AS earlier,
        count(*) OVER hosted AS total
    FROM ticket_records
    WINDOW hosted AS (PARTITION BY cinema_id, table_label)
)
SELECT record_id, cinema_id, table_label, sold_at,
    (earlier // 500 + 1)::INT AS page_no, (earlier % 500 + 1)::INT AS place, total > page_no * 500 AS has_more
FROM ranked
WHERE page_no <= 2
