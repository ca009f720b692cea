WITH RECURSIVE kept AS (
    SELECT page_id, scan_id, request_token, data ->> '$.page_token' AS page_token,
        json_array_length(data, '$.items')::BIGINT AS items
    FROM readable_pages
    QUALIFY row_number() OVER (PARTITION BY scan_id, request_token ORDER BY dumped_at DESC, page_id DESC) = 1
),
walk AS (
    SELECT page_id, scan_id, page_token, [page_id] AS visited, items AS items_so_far
    FROM kept WHERE request_token IS NULL
    UNION ALL
    SELECT kept.page_id, kept.scan_id, kept.page_token, list_append(visited, kept.page_id), items_so_far + items
    FROM walk JOIN kept ON kept.scan_id = walk.scan_id AND kept.request_token = walk.page_token
    WHERE NOT list_contains(visited, kept.page_id)
)
SELECT page_id, scan_id, len(visited)::INT AS page_no, items_so_far,
    CASE WHEN len(visited) < max(len(visited)) OVER (PARTITION BY scan_id) THEN NULL
        WHEN page_token IS NULL THEN 'complete'
        WHEN EXISTS (FROM kept WHERE kept.scan_id = walk.scan_id AND kept.request_token = walk.page_token) THEN 'loop'
        ELSE 'broken'
    END AS ending
FROM walk
