SELECT 'C01' AS category, record_id, sold_at AS raw_text, event_time AS parsed_at,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS canonical_text
FROM tickets
UNION ALL
SELECT 'C18', record_id, show_date, event_time, strftime(event_time, '%Y-%m-%d')
FROM screenings
