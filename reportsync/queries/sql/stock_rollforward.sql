SELECT record_id, cinema_id, goods_code,
    (n_closing_qty - (
        n_opening_qty + n_purchase_qty + n_transfer_in_qty + n_recall_qty + n_adjust_qty
        - n_return_qty - n_transfer_out_qty - n_issue_qty - n_waste_qty - n_sold_qty
    ))::DECIMAL(18, 2) AS movement_gap,
    lag(record_id) OVER article AS previous_record_id,
    (n_opening_qty - lag(n_closing_qty) OVER article)::DECIMAL(18, 2) AS carry_gap
FROM stock
WHERE event_time IS NOT NULL AND goods_code IS NOT NULL
WINDOW article AS (PARTITION BY cinema_id, goods_code ORDER BY event_time, record_id)
