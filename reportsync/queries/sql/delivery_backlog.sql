WITH tries AS (FROM batch_tries WHERE delivery <= 2),
behind AS (
    SELECT category, cinema_id, table_label, count(*) AS pending_batches,
        sum(if(action = 'delete', item_count, 0))::BIGINT AS pending_deletes,
        sum(if(action = 'insert', item_count, 0))::BIGINT AS pending_inserts,
        min(batch_no) AS next_batch_no, arg_min(action, batch_no) AS next_action
    FROM ticket_batches ANTI JOIN (FROM tries WHERE accepted) USING (cinema_id, table_label, batch_no)
    GROUP BY ALL
)
SELECT behind.*, count(*) AS failed_attempts, sum(calls)::BIGINT AS failed_calls,
    if(bool_or(last_status <> 429 AND last_status NOT BETWEEN 500 AND 599), 'refused', 'unavailable') AS cause
FROM behind JOIN tries USING (cinema_id, table_label)
WHERE batch_no = next_batch_no
GROUP BY ALL
