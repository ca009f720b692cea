WITH loaded AS (
    SELECT 'C01' AS category, cinema_id, table_label, record_id,
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))) AS cells,
        json_keys(to_json(ticket_records))[5:] AS names
    FROM ticket_records
    UNION ALL
    SELECT 'C04', cinema_id, table_label, record_id,
        list_value(*COLUMNS(* EXCLUDE (record_id, cinema_id, table_label, loaded_at))),
        json_keys(to_json(recharge_records))[5:]
    FROM recharge_records
),
dumped AS (
    SELECT *
    FROM page_items JOIN report_specs ON base_label = regexp_replace(table_label, '( Q[1-4])? \d{4}$', '')
    QUALIFY row_number() OVER (
        PARTITION BY category, cinema_id, table_label, record_id ORDER BY dumped_at DESC, page_id DESC, item_no DESC
    ) = 1
)
SELECT *
FROM (
    SELECT category, cinema_id, table_label, record_id, page_id,
        unnest(names) AS column_name,
        unnest(cells) AS loaded_value,
        unnest([nullif(array_to_string(fields[name] ->> '$[*].text', ''), '') FOR name IN header_names]) AS dumped_value
    FROM dumped JOIN loaded USING (category, cinema_id, table_label, record_id)
)
WHERE nullif(loaded_value, '') IS DISTINCT FROM dumped_value
