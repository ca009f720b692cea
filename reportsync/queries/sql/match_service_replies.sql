WITH sizes AS (
    SELECT cinema_id, table_label, count(*) AS size FROM ticket_records GROUP BY ALL
),
batches AS (
    SELECT cinema_id, table_label, (start // 1000 + 1)::INT AS batch_no, least(size - start, 1000)::INT AS item_count
    FROM (SELECT *, unnest(range(0, size, 1000)) AS start FROM sizes)
),
replies AS (
    SELECT *, 1 + count(*) FILTER (http_status BETWEEN 200 AND 299) OVER (
        PARTITION BY cinema_id, table_label ORDER BY reply_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS batch_no
    FROM service_replies
),
last_replies AS (
    SELECT *, count(*) OVER own AS tries FROM replies
    WINDOW own AS (PARTITION BY cinema_id, table_label, batch_no)
    QUALIFY reply_id = max(reply_id) OVER own
)
SELECT cinema_id, table_label, batches.batch_no, 'insert' AS action, item_count,
    CASE WHEN tries IS NULL THEN 'waiting' WHEN http_status BETWEEN 200 AND 299 THEN 'accepted' ELSE 'refused' END
        AS status,
    coalesce(tries, 0) AS calls, http_status AS last_status,
    if(status = 'accepted', id_prefix || '000', NULL) AS first_hosted_id,
    if(status = 'accepted', id_prefix || lpad((item_count - 1)::VARCHAR, 3, '0'), NULL) AS last_hosted_id
FROM batches LEFT JOIN last_replies USING (cinema_id, table_label, batch_no)
