SELECT hour_label AS date_time, cik, count(DISTINCT ip) AS unique_requests
FROM tracked_visits
GROUP BY ALL
