SELECT record_id, cinema_id,
    'stock Q' || quarter(loaded_at) || strftime(loaded_at, ' %Y') AS run_label,
    coalesce('stock Q' || quarter(event_time) || strftime(event_time, ' %Y'), run_label) AS event_label,
    event_label <> table_label AS moved
FROM stock
