SELECT
    day_label::TIMESTAMP AS date_time,
    cik,
    count(DISTINCT hour_label) AS hour_cells,
    count(DISTINCT ip) AS unique_requests
FROM tracked_visits
GROUP BY ALL
