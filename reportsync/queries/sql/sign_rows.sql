WITH messages AS (
    SELECT request_id,
        concat(
            'v1/export/', app_key,
            '_aop_timestamp', epoch_us(requested_at - INTERVAL 8 HOUR) // 1000,
            'channelCode', channel_code, 'cinemaLinkId', link_code, 'dataType', category,
            'leaseCode', lease_code, 'searchDate', search_date, 'searchDateType', span
        ) AS message,
        unhex(rpad(if(strlen(secret_key) > 64, sha1(secret_key), hex(secret_key)), 128, '0'))::BIT AS block
    FROM requests JOIN cinemas USING (cinema_id)
    WHERE error IS NULL
)
SELECT request_id, message,
    upper(sha1(
        xor(block, unhex(repeat('5C', 64))::BIT)::BLOB
        || unhex(sha1(xor(block, unhex(repeat('36', 64))::BIT)::BLOB || encode(message)))
    )) AS signature
FROM messages
