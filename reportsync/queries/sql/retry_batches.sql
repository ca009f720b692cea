SELECT category, cinema_id, table_label, ticket_batches.batch_no, action, item_count,
    CASE accepted WHEN true THEN 'delivered' WHEN false THEN 'failed' ELSE 'waiting' END AS status,
    coalesce(calls, 0)::INT AS calls, last_status
FROM ticket_batches LEFT JOIN (FROM batch_tries WHERE delivery = 1) USING (cinema_id, table_label, batch_no)
