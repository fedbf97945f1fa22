WITH edges AS (
    SELECT TIMESTAMP '2017-01-20 05:00:00' AS first_hour, TIMESTAMP '2017-06-10 17:00:00' AS last_hour
)
SELECT
    cik,
    count(DISTINCT CASE
        WHEN month_start - INTERVAL 12 HOUR >= first_hour
            AND last_day(month_start) + INTERVAL 11 HOUR <= last_hour
        THEN 'month ' || month_start
        WHEN day_label - INTERVAL 12 HOUR >= first_hour AND day_label + INTERVAL 11 HOUR <= last_hour
        THEN 'day ' || day_label
        ELSE 'hour ' || hour_label
    END) AS cells_merged,
    count(DISTINCT ip) AS window_uniques
FROM tracked_visits
JOIN edges ON hour_label BETWEEN first_hour AND last_hour
GROUP BY cik
