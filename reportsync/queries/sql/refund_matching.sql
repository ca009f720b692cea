SELECT refund.record_id, refund.cinema_id, refund.ticket_no, sale.record_id AS sale_record_id,
    date_diff('second', sale.event_time, refund.event_time) AS seconds_after_sale, sale.channel
FROM (FROM tickets WHERE n_ticket_count < 0) refund
LEFT JOIN (FROM tickets WHERE n_ticket_count > 0) sale
    ON sale.cinema_id = refund.cinema_id AND sale.ticket_no = refund.ticket_no AND sale.event_time <= refund.event_time
QUALIFY row_number() OVER (PARTITION BY refund.record_id ORDER BY sale.event_time DESC, sale.record_id) = 1
