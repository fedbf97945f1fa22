SELECT
    month_start,
    level,
    segment,
    count(DISTINCT cik) AS companies,
    count(DISTINCT ip) AS unique_requests
FROM (
    SELECT
        *,
        unnest(['industry', 'exchange', 'all']) AS level,
        unnest([coalesce(sic, 'unknown'), coalesce(exchange_name, 'unknown'), 'all']) AS segment
    FROM tracked_visits
    JOIN tracked USING (cik)
)
GROUP BY ALL
