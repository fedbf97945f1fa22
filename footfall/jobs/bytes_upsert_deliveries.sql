SELECT
    date_trunc('hour', request_time + INTERVAL 30 MINUTE) AS date_time,
    count(*) AS requests,
    sum(size) AS total_size
FROM requests_in_force
GROUP BY ALL
