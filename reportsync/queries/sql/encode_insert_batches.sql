WITH numbered AS (
    SELECT cinema_id, table_label, to_json(map(header_names, cells))::VARCHAR AS fields,
        row_number() OVER (PARTITION BY cinema_id, table_label ORDER BY event_time NULLS FIRST, record_id) - 1 AS place
    FROM tickets JOIN report_specs ON category = 'C01'
)
SELECT cinema_id, table_label, (place // 1000 + 1)::INT AS batch_no, count(*)::INT AS record_count,
    '{"records":[' || string_agg('{"fields":' || fields || '}', ',' ORDER BY place) || ']}' AS payload
FROM numbered
GROUP BY ALL
