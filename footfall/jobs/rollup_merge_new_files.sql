SELECT grain, date_time, cik, count(DISTINCT ip) AS unique_requests
FROM (
    SELECT
        cik,
        ip,
        unnest(['hourly', 'daily', 'monthly']) AS grain,
        unnest([
            date_trunc('hour', request_time + INTERVAL 30 MINUTE),
            date_trunc('day', request_time + INTERVAL 750 MINUTE),
            date_trunc('month', request_time + INTERVAL 750 MINUTE)
        ]) AS date_time
    FROM (
        SELECT request_time, cik, ip FROM requests
        UNION ALL
        SELECT request_time, cik, ip FROM daily_lines WHERE request_time IS NOT NULL
    )
    WHERE ip IS NOT NULL AND cik IN (SELECT cik FROM tracked)
)
GROUP BY ALL
