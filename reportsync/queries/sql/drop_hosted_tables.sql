SELECT 'C02' AS category, cinema_id, table_label, count(*) AS records
FROM goods_records
WHERE table_label <> 'goods 2023'
GROUP BY ALL
