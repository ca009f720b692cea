SELECT record_id, cinema_id, loaded_at,
    first(loaded_at) OVER copies AS first_loaded_at,
    first(record_id) OVER copies AS kept_record_id
FROM tickets
WINDOW copies AS (PARTITION BY cinema_id, table_label, cells ORDER BY loaded_at, record_id)
QUALIFY loaded_at > first_loaded_at
