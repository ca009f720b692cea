SELECT page_id, item_no::INT AS item_no, record_id, field.key AS field_name,
    field.value ->> '$[0].text' AS cell_value
FROM (SELECT page_id, item_no, record_id, unnest(map_entries(fields)) AS field FROM page_items)
