SELECT record_id, cinema_id, table_label, event_time::DATE AS calendar_date
FROM tickets
QUALIFY calendar_date = max(calendar_date) OVER (PARTITION BY cinema_id, table_label)
