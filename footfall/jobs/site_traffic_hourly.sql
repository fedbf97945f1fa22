SELECT hour_label AS date_time, sum(size) AS total_size, count(DISTINCT ip) AS unique_requests
FROM requests
GROUP BY ALL
