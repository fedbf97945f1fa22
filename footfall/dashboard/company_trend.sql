SELECT grain, date_time, epoch_ms(date_time) AS x, unique_requests
FROM cells
WHERE cik = '0007300417'
    AND date_time <= '2017-06-16 08:00:00'
    AND (
        grain = 'hourly' AND date_time >= '2017-06-09 08:00:00'
        OR grain = 'daily' AND date_time >= '2017-06-03 08:00:00'
    )
