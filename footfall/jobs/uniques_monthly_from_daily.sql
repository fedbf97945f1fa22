SELECT
    month_start AS date_time,
    cik,
    count(DISTINCT day_label) AS day_cells,
    count(DISTINCT ip) AS unique_requests
FROM tracked_visits
GROUP BY ALL
