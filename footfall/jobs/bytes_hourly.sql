SELECT hour_label AS date_time, sum(size) AS total_size
FROM requests
GROUP BY ALL
