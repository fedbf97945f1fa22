SELECT
    month_start,
    cik,
    count(DISTINCT hour_label) AS hour_cells,
    count(DISTINCT day_label) AS day_cells,
    count(DISTINCT ip) AS from_hourly,
    count(DISTINCT ip) AS from_daily,
    count(DISTINCT ip) AS from_monthly
FROM tracked_visits
GROUP BY ALL
