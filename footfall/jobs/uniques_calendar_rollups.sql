SELECT grain, date_trunc(unit, request_time) AS date_time, cik, count(DISTINCT ip) AS unique_requests
FROM (
    SELECT
        *,
        unnest(['hourly', 'daily', 'monthly']) AS grain,
        unnest(['hour', 'day', 'month']) AS unit
    FROM tracked_visits
)
GROUP BY ALL
