WITH runs(run_date) AS (
    VALUES (DATE '2024-01-01'), (DATE '2024-03-01'), (DATE '2024-04-01'), (DATE '2024-04-06')
),
days AS (
    SELECT run_date, category, base_label,
        run_date - unnest(range(1, if(category = 'C01', 15, dayofyear(run_date))))::INT AS covered
    FROM runs, report_specs
    WHERE category IN ('C01', 'C02', 'C03', 'C04', 'C05', 'C07', 'C18')
),
periods AS (
    SELECT DISTINCT run_date, category,
        if(category = 'C01' OR month(covered) = month(run_date), 'day', 'month') AS span,
        left(covered::VARCHAR, if(span = 'day', 10, 7)) AS period,
        base_label || CASE category
            WHEN 'C01' THEN ''
            WHEN 'C07' THEN ' Q' || quarter(covered) || ' ' || year(covered)
            ELSE ' ' || year(covered)
        END AS table_label
    FROM days
)
SELECT cinema_id, run_date, category,
    row_number() OVER (PARTITION BY cinema_id, run_date, category ORDER BY period)::INT AS seq,
    span, period, table_label
FROM cinemas, periods
