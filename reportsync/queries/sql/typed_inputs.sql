-- Views that the other statements share: the input tables with parsed times, periods and JSON.
-- A column n_x is the number in cell x.
tickets AS (
    SELECT *,
        CASE WHEN regexp_full_match(sold_at, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND sold_at NOT LIKE '0000%'
            THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS event_time,
        (event_time - INTERVAL 6 HOUR)::DATE AS business_date,
        CASE WHEN regexp_full_match(show_date, '\d{4}-\d\d?-\d\d?') AND show_date NOT LIKE '0000%'
            THEN try_strptime(show_date, '%Y-%m-%d') END::DATE AS show_day,
        TRY_CAST(regexp_extract(COLUMNS('^(ticket_count|ticket_price|paid_amount)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM ticket_records
),
goods AS (
    SELECT *,
        CASE WHEN regexp_full_match(sold_at, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND sold_at NOT LIKE '0000%'
            THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS event_time,
        event_time::DATE AS business_date,
        TRY_CAST(regexp_extract(COLUMNS('^(paid_amount|quantity)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM goods_records
),
recharges AS (
    SELECT *,
        CASE WHEN regexp_full_match(recharged_at, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND recharged_at NOT LIKE '0000%'
            THEN try_strptime(recharged_at, '%Y-%m-%d %H:%M:%S') END AS event_time,
        event_time::DATE AS business_date,
        TRY_CAST(regexp_extract(COLUMNS('^(recharge_amount|balance_after)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM recharge_records
),
spends AS (
    SELECT *,
        CASE WHEN regexp_full_match(spent_at, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND spent_at NOT LIKE '0000%'
            THEN try_strptime(spent_at, '%Y-%m-%d %H:%M:%S') END AS event_time,
        event_time::DATE AS business_date,
        TRY_CAST(regexp_extract(COLUMNS('^(spent_amount)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM spend_records
),
stock AS (
    SELECT *,
        CASE WHEN regexp_full_match(counted_at, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND counted_at NOT LIKE '0000%'
            THEN try_strptime(counted_at, '%Y-%m-%d %H:%M:%S') END AS event_time,
        event_time::DATE AS business_date,
        TRY_CAST(regexp_extract(COLUMNS('^(.*_qty|average_cost)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM stock_records
),
screenings AS (
    SELECT *,
        CASE WHEN regexp_full_match(show_date, '\d{4}-\d\d?-\d\d?') AND show_date NOT LIKE '0000%'
            THEN try_strptime(show_date, '%Y-%m-%d') END AS event_time,
        event_time::DATE AS business_date,
        CASE WHEN regexp_full_match(show_time, '\d\d?:\d\d') THEN try_strptime(show_time, '%H:%M')::TIME END AS clock,
        TRY_CAST(regexp_extract(COLUMNS('^(attendance|box_office|seats|film_minutes)$'), '^-?\d{1,12}(\.\d\d?)?$')
            AS DECIMAL(18, 2)) AS 'n_\1',
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text
    FROM screening_records
),
latest_shows AS (
    SELECT * FROM screenings WHERE show_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cinema_id, show_no ORDER BY loaded_at DESC, record_id DESC) = 1
),
requests AS (
    SELECT *,
        CASE WHEN search_date LIKE '0000%' THEN NULL
            WHEN span = 'day' AND regexp_full_match(search_date, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(search_date, '%Y-%m-%d')
            WHEN span = 'month' AND regexp_full_match(search_date, '\d{4}-\d\d?')
                THEN try_strptime(search_date, '%Y-%m')
        END::DATE AS first_date,
        CASE WHEN regexp_full_match(category, 'C(0[1-9]|1[0-5]|18)') IS NOT TRUE THEN 'bad_category'
            WHEN span IS NULL OR span NOT IN ('day', 'month') THEN 'bad_span'
            WHEN first_date IS NULL THEN 'bad_date'
        END AS error,
        CASE WHEN error IS NULL THEN first_date END AS period_start,
        (period_start + if(span = 'day', INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS period_end,
        left(period_start::VARCHAR, if(span = 'day', 10, 7)) AS period,
        json_extract(if(json_valid(response), response, NULL), '$.data.bizData.downloadUrlList') AS listing,
        coalesce(json_type(listing) IN ('ARRAY', 'NULL'), false) AS answered
    FROM export_requests
),
readable_pages AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.data') AS data
    FROM record_pages
    WHERE json_type(data, '$.items') = 'ARRAY'
),
page_items AS (
    SELECT * EXCLUDE (item), item ->> '$.record_id' AS record_id, (item -> '$.fields')::MAP(VARCHAR, JSON) AS fields
    FROM (
        SELECT page_id, cinema_id, table_label, dumped_at,
            unnest(data -> '$.items[*]') AS item, unnest(range(json_array_length(data, '$.items')::INT)) AS item_no
        FROM readable_pages
    )
),
-- A first delivery of the ticket tables: the requested deletes, then inserts of all other records.
ticket_batches AS (
    SELECT 'C01' AS category, cinema_id, table_label,
        (row_number() OVER (PARTITION BY cinema_id, table_label ORDER BY action, start))::INT AS batch_no,
        action, least(size - start, capacity)::INT AS item_count
    FROM (
        SELECT *, unnest(range(0, size, capacity)) AS start
        FROM (
            SELECT cinema_id, table_label, if(doomed, 'delete', 'insert') AS action, if(doomed, 500, 1000) AS capacity,
                count(*) AS size
            FROM ticket_records
            LEFT JOIN (SELECT DISTINCT cinema_id, table_label, record_id, true AS doomed FROM delete_requests)
                USING (cinema_id, table_label, record_id)
            GROUP BY ALL
        )
    )
),
-- The answer to each call of a ticket table: its logged replies, then enough timeouts for three deliveries.
call_answers AS (
    SELECT cinema_id, table_label, http_status, row_number() OVER own AS call_no,
        count(*) FILTER (http_status <> 429 AND http_status NOT BETWEEN 500 AND 599)
            OVER (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS final_answers_before
    FROM (
        SELECT cinema_id, table_label, false AS unlogged, reply_id, http_status FROM service_replies
        UNION ALL
        SELECT cinema_id, table_label, true, unnest(range(9)), NULL FROM ticket_batches WHERE batch_no = 1
    )
    WINDOW own AS (PARTITION BY cinema_id, table_label ORDER BY unlogged, reply_id)
),
-- A try is the calls that one delivery makes for one batch: up to a final answer, and three at most.
-- An accepted try moves on to the next batch, and a failed one to the next delivery.
batch_tries AS (
    SELECT *, 1 + count(*) FILTER (accepted) OVER earlier AS batch_no,
        1 + count(*) FILTER (NOT accepted) OVER earlier AS delivery
    FROM (
        SELECT cinema_id, table_label, min(call_no) AS first_call, count(*) AS calls,
            last(http_status ORDER BY call_no) AS last_status,
            coalesce(last_status BETWEEN 200 AND 299, false) AS accepted
        FROM (
            SELECT *, (call_no - min(call_no) OVER (PARTITION BY cinema_id, table_label, final_answers_before)) // 3
                AS spent_budgets
            FROM call_answers
        )
        GROUP BY cinema_id, table_label, final_answers_before, spent_budgets
    )
    WINDOW earlier AS (
        PARTITION BY cinema_id, table_label ORDER BY first_call ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
