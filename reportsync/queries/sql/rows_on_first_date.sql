SELECT record_id, cinema_id, table_label, event_time::DATE AS calendar_date
FROM goods
QUALIFY calendar_date = min(calendar_date) OVER (PARTITION BY cinema_id, table_label)
