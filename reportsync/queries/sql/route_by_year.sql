SELECT record_id, cinema_id,
    'goods ' || strftime(loaded_at, '%Y') AS run_label,
    coalesce('goods ' || strftime(event_time, '%Y'), run_label) AS event_label,
    event_label <> table_label AS moved
FROM goods
