WITH manifests AS (
    SELECT request_id, requested_at, json_array_length(listing)::INT AS listed_files FROM requests WHERE answered
),
files AS (
    SELECT request_id, file_no, min(landed_at) AS landed_at, min(octet_length(file_bytes)) AS bytes
    FROM export_files GROUP BY ALL
)
SELECT manifests.request_id, listed_files, count(file_no)::INT AS landed_files,
    coalesce(sum(bytes), 0)::BIGINT AS landed_bytes, landed_files = listed_files AS complete,
    CASE WHEN complete THEN max(greatest(requested_at, landed_at)) END AS completed_at
FROM manifests
LEFT JOIN files ON files.request_id = manifests.request_id AND file_no BETWEEN 0 AND listed_files - 1
GROUP BY manifests.request_id, listed_files
