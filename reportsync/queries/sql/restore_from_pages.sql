WITH specs AS (
    SELECT base_label, arg_min(header_names, category) AS header_names FROM report_specs GROUP BY ALL
)
SELECT cinema_id, table_label, record_id, page_id,
    count(*) OVER (PARTITION BY cinema_id, table_label, record_id) AS copies,
    array_to_string(
        [coalesce(array_to_string(fields[name] ->> '$[*].text', ''), '') FOR name IN header_names], '|'
    ) AS row_text
FROM page_items
JOIN specs ON base_label = regexp_replace(table_label, '( Q[1-4])? \d{4}$', '')
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cinema_id, table_label, record_id ORDER BY dumped_at DESC, page_id DESC, item_no DESC
) = 1
