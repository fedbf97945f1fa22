WITH months AS (
    SELECT unnest(generate_series(DATE '2016-07-01', DATE '2017-06-01', INTERVAL 1 MONTH))::DATE AS until
)
SELECT
    cik,
    until AS month_start,
    count(DISTINCT tracked_visits.month_start) AS active_months,
    count(DISTINCT ip) AS uniques_to_date
FROM tracked_visits
JOIN months ON tracked_visits.month_start BETWEEN '2016-07-01' AND until
GROUP BY cik, until
