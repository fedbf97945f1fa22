SELECT
    month_start,
    cik,
    count(DISTINCT (hour_label, ip)) AS hourly_sum,
    count(DISTINCT (day_label, ip)) AS daily_sum,
    count(DISTINCT ip) AS window_uniques,
    hourly_sum / window_uniques AS inflation
FROM tracked_visits
GROUP BY month_start, cik
