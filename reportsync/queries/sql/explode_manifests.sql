SELECT request_id, unnest(range(json_array_length(listing)::INT))::INT AS file_no,
    'listed' AS status, unnest(listing ->> '$[*]') AS entry
FROM requests WHERE answered
UNION ALL
SELECT request_id, -1, if(answered, 'empty', 'error'), NULL
FROM requests WHERE NOT answered OR json_array_length(listing) = 0
