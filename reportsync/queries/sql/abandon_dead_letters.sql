WITH given_up AS (
    SELECT cinema_id, table_label, batch_no AS abandoned_no FROM batch_tries
    WHERE delivery <= 2 AND NOT accepted
    GROUP BY ALL HAVING count(*) = 2
),
outcomes AS (
    SELECT cinema_id, table_label, accepted,
        batch_no + (delivery = 3 AND abandoned_no IS NOT NULL)::INT AS batch_no
    FROM batch_tries LEFT JOIN given_up USING (cinema_id, table_label)
    WHERE delivery = 3 OR (delivery < 3 AND accepted)
)
SELECT category, cinema_id, table_label, ticket_batches.batch_no, action, item_count,
    CASE WHEN ticket_batches.batch_no = abandoned_no THEN 'abandoned'
        WHEN accepted THEN 'delivered' WHEN NOT accepted THEN 'failed' ELSE 'waiting' END AS status
FROM ticket_batches
LEFT JOIN given_up USING (cinema_id, table_label)
LEFT JOIN outcomes USING (cinema_id, table_label, batch_no)
