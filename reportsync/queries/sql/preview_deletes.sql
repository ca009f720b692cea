SELECT asked.cinema_id, asked.table_label, asked.record_id, asked.requests,
    CASE WHEN tickets.record_id IS NULL THEN 'unknown_id'
        WHEN tickets.cinema_id <> asked.cinema_id THEN 'other_cinema'
        WHEN tickets.table_label IS DISTINCT FROM asked.table_label THEN 'other_label'
        ELSE 'deletes'
    END AS outcome,
    tickets.business_date
FROM (SELECT cinema_id, table_label, record_id, count(*) AS requests FROM delete_requests GROUP BY ALL) AS asked
LEFT JOIN tickets ON tickets.record_id = asked.record_id
