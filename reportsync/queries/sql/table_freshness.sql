WITH made AS (
    SELECT cinema_id, category, requested_at, answered,
        max(requested_at) FILTER (answered) OVER (PARTITION BY cinema_id, category) AS last_answer
    FROM requests
    WHERE error IS NULL AND requested_at <= TIMESTAMP '2024-04-06 15:30:00'
),
board AS (
    SELECT cinema_id, unnest(['C01', 'C02', 'C03', 'C04', 'C05', 'C06', 'C07', 'C18']) AS category FROM cinemas
)
SELECT cinema_id, category, max(last_answer) AS last_answered_at, count(requested_at) AS requests,
    count(*) FILTER (NOT answered) AS failures,
    count(*) FILTER (NOT answered AND (last_answer IS NULL OR requested_at > last_answer)) AS failures_since,
    coalesce(last_answered_at + to_hours(if(category = 'C01', 1, 24)) < TIMESTAMP '2024-04-06 15:30:00', true) AS stale
FROM board LEFT JOIN made USING (cinema_id, category)
GROUP BY cinema_id, category
