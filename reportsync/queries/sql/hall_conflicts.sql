WITH shows AS (
    SELECT cinema_id, hall_code, show_no, business_date + clock AS starts,
        starts + to_minutes(n_film_minutes::BIGINT) AS ends
    FROM latest_shows
    WHERE n_film_minutes BETWEEN 1 AND 1440 AND n_film_minutes = floor(n_film_minutes)
)
SELECT cinema_id, hall_code, a.show_no AS first_show_no, b.show_no AS second_show_no, b.starts AS overlap_start,
    date_diff('minute', b.starts, least(a.ends, b.ends))::INT AS overlap_minutes
FROM shows a JOIN shows b USING (cinema_id, hall_code)
WHERE b.starts < a.ends AND (a.starts < b.starts OR (a.starts = b.starts AND a.show_no < b.show_no))
