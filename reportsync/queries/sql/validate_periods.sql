SELECT request_id, error, period, period_start, period_end
FROM requests
