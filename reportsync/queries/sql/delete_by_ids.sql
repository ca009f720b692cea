SELECT record_id, cinema_id, row_text
FROM tickets ANTI JOIN delete_requests USING (record_id, cinema_id, table_label)
