WITH numbered AS (
    SELECT cinema_id, table_label, record_id,
        row_number() OVER (PARTITION BY cinema_id, table_label ORDER BY event_time, record_id) - 1 AS place
    FROM tickets
    WHERE event_time < TIMESTAMP '2024-03-23 06:00:00'
)
SELECT cinema_id, table_label, (place // 500 + 1)::INT AS batch_no, count(*)::INT AS id_count,
    to_json({'records': list(record_id ORDER BY place)})::VARCHAR AS payload
FROM numbered
GROUP BY ALL
